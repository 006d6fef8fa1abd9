SELECT COALESCE(AVG(100 - failure_rate), 100.0) AS quality_score
FROM validation_log WHERE CAST(run_at AS DATE) = DATE '2024-03-15'
