WITH {loaded_fact}
SELECT customer_id, COUNT(DISTINCT transaction_id) AS total_orders, SUM(revenue_usd) AS lifetime_revenue
FROM loaded_fact WHERE customer_id IS NOT NULL
GROUP BY 1 ORDER BY lifetime_revenue DESC, customer_id LIMIT 20
