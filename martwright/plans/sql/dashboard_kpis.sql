WITH {loaded_fact},
months AS (
    SELECT year(date) AS y, month(date) AS m, SUM(revenue_usd) AS rev
    FROM loaded_fact WHERE region IS NOT NULL AND region <> 'Unknown' GROUP BY 1, 2
), ranked AS (SELECT *, row_number() OVER (ORDER BY y DESC, m DESC) AS i FROM months),
two AS (
    SELECT COALESCE(SUM(CASE WHEN i = 1 THEN rev END), 0.0) AS cur,
           COALESCE(SUM(CASE WHEN i = 2 THEN rev END), 0.0) AS prev FROM ranked
), recs AS (
    SELECT CAST(COALESCE(SUM(records_loaded), 0) AS BIGINT) AS r FROM ingestion_log
    WHERE source = 'pos_transactions' AND CAST(run_timestamp AS DATE) = DATE '2024-03-15'
), score AS (
    SELECT COALESCE(AVG(100 - failure_rate), 100.0) AS q FROM validation_log
    WHERE CAST(run_at AS DATE) = DATE '2024-03-15'
)
SELECT cur AS current_revenue, prev AS previous_revenue,
       CASE WHEN prev > 0 THEN (cur - prev) / prev * 100 ELSE 0.0 END AS change_pct,
       r AS records_today, r - 5000 AS vs_target, q AS quality_score
FROM two, recs, score
