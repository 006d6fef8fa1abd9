SELECT ingested_at AS batch_at, COUNT(*) AS rows_landed, COUNT(date) AS rows_with_date,
       COUNT(*) FILTER (WHERE date > ingested_at) AS future_rows,
       COUNT(*) FILTER (WHERE date < CAST(CAST(ingested_at AS DATE) - INTERVAL 1 DAY AS TIMESTAMP)) AS late_rows,
       CAST(floor(MAX(epoch_us(ingested_at) - epoch_us(date)) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM raw_transactions GROUP BY 1
