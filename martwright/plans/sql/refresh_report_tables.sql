WITH {loaded_fact},
earlier AS (
    SELECT transaction_id, arg_max(struct_pack(r := revenue_usd, u := units_sold), ingested_at) AS was
    FROM batch_reps WHERE ingested_at < TIMESTAMP '2024-06-01' GROUP BY 1
),
sales AS (
    SELECT f.*, year(date) AS y, month(date) AS m, quarter(date) AS q,
           e.transaction_id IS NULL OR revenue_usd IS DISTINCT FROM was.r OR units_sold IS DISTINCT FROM was.u AS touched
    FROM loaded_fact f LEFT JOIN earlier e USING (transaction_id)
),
groups AS (
    SELECT 'monthly_revenue_by_region' AS report, bool_or(touched) AS touched, SUM(revenue_usd) AS revenue FROM sales WHERE region IS NOT NULL GROUP BY y, m, region
    UNION ALL
    SELECT 'top_products_by_quarter', bool_or(touched), SUM(revenue_usd) FROM sales WHERE product_sku IS NOT NULL GROUP BY y, q, product_sku
    UNION ALL
    SELECT 'customer_lifetime_value_summary', bool_or(touched), SUM(revenue_usd) FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL
    SELECT 'rep_performance_scorecard', bool_or(touched), SUM(revenue_usd) FROM sales WHERE region IS NOT NULL GROUP BY rep_id, region
)
SELECT r AS report, COUNT(g.report) AS report_rows, COUNT(*) FILTER (touched) AS rows_touched, COALESCE(SUM(revenue), 0) AS total_revenue
FROM (VALUES ('monthly_revenue_by_region'), ('top_products_by_quarter'), ('customer_lifetime_value_summary'), ('rep_performance_scorecard')) t(r)
LEFT JOIN groups g ON g.report = r GROUP BY 1
