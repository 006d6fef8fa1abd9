WITH {loaded_fact},
spans AS (
    SELECT f.transaction_id, f.date, CAST(date_trunc('month', f.date) AS DATE) + INTERVAL 1 MONTH AS close, l.revenue_usd AS final
    FROM ordered_reps f JOIN ordered_reps l ON f.transaction_id = l.transaction_id AND l.last_i = 1
    WHERE f.first_i = 1
),
closed AS (
    SELECT s.transaction_id, arg_max(b.revenue_usd, b.ingested_at) AS closed
    FROM spans s JOIN batch_reps b ON b.transaction_id = s.transaction_id AND b.ingested_at < s.close GROUP BY 1
),
months AS (
    SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
           COALESCE(SUM(closed), 0) AS revenue_at_close, COALESCE(SUM(final) FILTER (closed IS NULL), 0) AS late_revenue,
           COALESCE(SUM(final - closed), 0) AS correction_revenue, SUM(final) AS final_revenue
    FROM spans LEFT JOIN closed USING (transaction_id) GROUP BY 1, 2
)
SELECT *, CASE WHEN revenue_at_close <> 0 THEN (final_revenue - revenue_at_close) / revenue_at_close * 100 END AS change_pct FROM months
