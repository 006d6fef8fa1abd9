WITH {loaded_fact}
SELECT region AS region_name,
       COALESCE(SUM(CASE WHEN channel = 'Direct' THEN revenue_usd END), 0.0) AS "Direct",
       COALESCE(SUM(CASE WHEN channel = 'Partner' THEN revenue_usd END), 0.0) AS "Partner",
       COALESCE(SUM(CASE WHEN channel = 'Web' THEN revenue_usd END), 0.0) AS "Web",
       COALESCE(SUM(CASE WHEN channel = 'Store' THEN revenue_usd END), 0.0) AS "Store",
       COALESCE(SUM(CASE WHEN channel = 'Marketplace' THEN revenue_usd END), 0.0) AS "Marketplace"
FROM loaded_fact
WHERE region IS NOT NULL AND region <> 'Unknown'
  AND channel IN ('Direct', 'Partner', 'Web', 'Store', 'Marketplace')
GROUP BY 1
