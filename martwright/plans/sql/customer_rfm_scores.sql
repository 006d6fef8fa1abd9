WITH {loaded_fact},
customers AS (
    SELECT customer_id, CAST(MAX(date) AS DATE) AS last_purchase_date, COUNT(*) AS orders, SUM(revenue_usd) AS revenue
    FROM loaded_fact WHERE customer_id IS NOT NULL AND date < TIMESTAMP '2024-07-01' GROUP BY 1
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase_date) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY round(revenue * 100)) - 1) // COUNT(*) OVER () AS INTEGER) AS revenue_score
FROM customers
