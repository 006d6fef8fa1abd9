SELECT source, CAST(year(run_timestamp) AS INTEGER) AS year, CAST(month(run_timestamp) AS INTEGER) AS month,
       COUNT(*) AS attempts, COUNT(*) FILTER (WHERE starts_with(status, 'Failed')) AS failures,
       COUNT(*) FILTER (WHERE starts_with(status, 'Failed')) * 100.0 / COUNT(*) AS failure_pct
FROM ingestion_log WHERE source IS NOT NULL GROUP BY 1, 2, 3
