SELECT CAST(COALESCE(SUM(records_loaded), 0) AS BIGINT) AS records,
       CAST(COALESCE(SUM(records_loaded), 0) AS BIGINT) - 5000 AS vs_target
FROM ingestion_log WHERE source = 'pos_transactions' AND CAST(run_timestamp AS DATE) = DATE '2024-03-15'
