SELECT CAST(run_timestamp AS DATE) AS day, source, COUNT(*) AS runs,
       CAST(COALESCE(SUM(records_loaded), 0) AS BIGINT) AS records,
       COUNT(*) FILTER (WHERE starts_with(status, 'Failed')) AS failed_runs
FROM ingestion_log GROUP BY 1, 2
