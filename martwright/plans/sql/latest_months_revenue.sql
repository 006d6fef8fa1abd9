WITH {loaded_fact}
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, SUM(revenue_usd) AS rev
FROM loaded_fact WHERE region IS NOT NULL AND region <> 'Unknown'
GROUP BY 1, 2 ORDER BY 1 DESC, 2 DESC LIMIT 2
