SELECT ingested_at AS batch_at, COUNT(*) AS rows_landed, 5000 - COUNT(*) AS shortfall
FROM raw_transactions GROUP BY 1 HAVING COUNT(*) < 5000
