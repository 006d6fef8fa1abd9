WITH {loaded_fact}
SELECT rep_id, CAST(SUM(units_sold) AS BIGINT) AS units, SUM(revenue_usd) AS rev
FROM loaded_fact WHERE region IS NOT NULL AND region <> 'Unknown'
GROUP BY 1
