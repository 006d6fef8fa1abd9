WITH {loaded_fact}
SELECT customer_id, 'Standard' AS segment, MIN(CAST(date AS DATE)) AS first_purchase_date,
       MAX(CAST(date AS DATE)) AS latest_purchase_date, COUNT(DISTINCT transaction_id) AS total_orders,
       SUM(revenue_usd) AS lifetime_revenue
FROM loaded_fact WHERE customer_id IS NOT NULL
GROUP BY 1
