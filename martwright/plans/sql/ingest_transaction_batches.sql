SELECT ingested_at AS run_timestamp, 'pos_transactions' AS source, COUNT(*) AS records_loaded, 'Success' AS status
FROM raw_transactions GROUP BY 1
