WITH {loaded_fact},
news AS (SELECT b, COUNT(*) AS n FROM (SELECT MIN(ingested_at) AS b FROM valid GROUP BY transaction_id) GROUP BY 1),
batches AS (SELECT DISTINCT ingested_at FROM raw_transactions)
SELECT strftime(ingested_at, 'ETL-%Y%m%d%H%M%S') AS run_id, 'Transform & Load' AS pipeline_step, 'etl_user' AS user_name,
       CAST(COALESCE(SUM(n) OVER (ORDER BY ingested_at), 0) AS BIGINT) AS rows_affected, 'Success' AS status, ingested_at AS timestamp
FROM batches LEFT JOIN news ON b = ingested_at
