WITH {loaded_fact}
SELECT product_sku, SUM(revenue_usd) AS rev
FROM loaded_fact
WHERE CAST(date AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND product_sku IS NOT NULL
GROUP BY 1 ORDER BY rev DESC, product_sku LIMIT 10
