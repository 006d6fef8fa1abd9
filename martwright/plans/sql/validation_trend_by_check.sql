SELECT check_name, CAST(year(run_at) AS INTEGER) AS year, CAST(month(run_at) AS INTEGER) AS month,
       COUNT(*) AS check_rows, CAST(SUM(records_checked) AS BIGINT) AS total_checked,
       CAST(COALESCE(SUM(records_failed), 0) AS BIGINT) AS total_failed, AVG(failure_rate) AS avg_failure_rate
FROM validation_log GROUP BY 1, 2, 3
