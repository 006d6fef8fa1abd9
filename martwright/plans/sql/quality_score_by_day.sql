SELECT CAST(run_at AS DATE) AS day, COUNT(*) AS check_rows, COALESCE(AVG(100 - failure_rate), 100.0) AS quality_score
FROM validation_log GROUP BY 1
