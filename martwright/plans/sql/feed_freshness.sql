WITH s AS (
    SELECT source,
           MAX(run_timestamp) FILTER (WHERE run_timestamp < TIMESTAMP '2024-07-01 00:00:00' AND lower(status) = 'success') AS last_success_at,
           MAX(run_timestamp) FILTER (WHERE run_timestamp < TIMESTAMP '2024-07-01 00:00:00') AS last_attempt_at
    FROM ingestion_log WHERE source IS NOT NULL GROUP BY 1
)
SELECT source, last_success_at,
       CAST(floor((epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(last_success_at)) / 3600000000.0) AS BIGINT) AS hours_since,
       last_attempt_at
FROM s
