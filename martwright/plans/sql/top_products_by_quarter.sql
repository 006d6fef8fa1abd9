WITH {loaded_fact}
SELECT CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, product_sku,
       'General' AS category, SUM(revenue_usd) AS total_revenue
FROM loaded_fact WHERE product_sku IS NOT NULL
GROUP BY 1, 2, 3
