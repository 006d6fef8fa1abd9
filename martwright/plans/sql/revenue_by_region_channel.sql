WITH {loaded_fact}
SELECT region AS region_name, channel, SUM(revenue_usd) AS rev
FROM loaded_fact
WHERE region IS NOT NULL AND region <> 'Unknown' AND channel IS NOT NULL
GROUP BY 1, 2
