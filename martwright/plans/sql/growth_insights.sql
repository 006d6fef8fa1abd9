WITH {loaded_fact},
first_batch AS (SELECT customer_id, MIN(ingested_at) AS b FROM valid WHERE customer_id IS NOT NULL GROUP BY 1),
members AS (
    SELECT v.customer_id, MAX(v.channel) AS channel, MAX(v.region) AS region
    FROM valid v JOIN first_batch f ON v.customer_id = f.customer_id AND v.ingested_at = f.b GROUP BY 1
),
valued AS (
    SELECT f.customer_id, any_value(m.channel) AS channel, any_value(m.region) AS region,
           date_trunc('quarter', MIN(date)) AS won, SUM(revenue_usd) AS revenue
    FROM loaded_fact f JOIN members m ON f.customer_id = m.customer_id GROUP BY 1
),
found AS (
    SELECT 'region_value' AS insight, region AS subject, AVG(revenue) AS value, (SELECT AVG(revenue) FROM valued) AS baseline
    FROM valued GROUP BY region
    UNION ALL
    SELECT 'product_demand', product_sku, COUNT(*) FILTER (date >= TIMESTAMP '2024-06-24'), COUNT(*) FILTER (date < TIMESTAMP '2024-06-24') / 12
    FROM loaded_fact
    WHERE channel = 'Direct' AND date >= TIMESTAMP '2024-04-01' AND date < TIMESTAMP '2024-07-01' GROUP BY product_sku
    UNION ALL
    SELECT 'channel_trend', channel, AVG(revenue) FILTER (won = DATE '2024-04-01'), AVG(revenue) FILTER (won = DATE '2023-10-01')
    FROM valued GROUP BY channel
    HAVING COUNT(*) FILTER (won = DATE '2024-04-01') > 0 AND COUNT(*) FILTER (won = DATE '2023-10-01') > 0
)
SELECT *, CASE WHEN baseline <> 0 THEN (value - baseline) / baseline * 100 END AS change_pct FROM found WHERE subject IS NOT NULL
