WITH {loaded_fact},
first_batch AS (SELECT customer_id, MIN(ingested_at) AS b FROM valid WHERE customer_id IS NOT NULL GROUP BY 1),
members AS (
    SELECT v.customer_id, MAX(v.channel) AS acquisition_channel
    FROM valid v JOIN first_batch f ON v.customer_id = f.customer_id AND v.ingested_at = f.b GROUP BY 1
),
valued AS (
    SELECT customer_id, MIN(date) AS first_purchase, SUM(revenue_usd) AS revenue
    FROM loaded_fact WHERE customer_id IS NOT NULL GROUP BY 1
),
quarters AS (
    SELECT acquisition_channel, CAST(year(first_purchase) AS INTEGER) AS year, CAST(quarter(first_purchase) AS INTEGER) AS quarter,
           COUNT(*) AS customers, AVG(revenue) AS avg_lifetime_revenue
    FROM valued JOIN members USING (customer_id) GROUP BY 1, 2, 3
)
SELECT *, (avg_lifetime_revenue / LAG(avg_lifetime_revenue) OVER (PARTITION BY acquisition_channel ORDER BY year, quarter) - 1) * 100 AS change_pct
FROM quarters
