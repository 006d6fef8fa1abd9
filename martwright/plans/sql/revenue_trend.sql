WITH {loaded_fact}
SELECT CAST(date AS DATE) AS date, region AS region_name, SUM(revenue_usd) AS rev
FROM loaded_fact
WHERE CAST(date AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND region IN ('NORAM', 'EMEA')
GROUP BY 1, 2 ORDER BY 1, 2
