WITH {loaded_fact},
firsts AS (SELECT transaction_id, MIN(ingested_at) AS b FROM valid GROUP BY 1),
per_batch AS (
    SELECT ingested_at AS batch_at, COUNT(*) AS rows_landed,
           COUNT(*) FILTER (WHERE transaction_id IS NOT NULL AND date IS NOT NULL AND revenue_usd IS NOT NULL
                            AND NOT isnan(revenue_usd) AND revenue_usd > 0 AND revenue_usd < 1000000) AS valid_rows
    FROM raw_transactions GROUP BY 1
), news AS (SELECT b AS batch_at, COUNT(*) AS new_ids FROM firsts GROUP BY 1)
SELECT p.batch_at, p.rows_landed, p.valid_rows, CAST(COALESCE(n.new_ids, 0) AS BIGINT) AS new_ids,
       CAST(SUM(COALESCE(n.new_ids, 0)) OVER (ORDER BY p.batch_at) AS BIGINT) AS fact_rows
FROM per_batch p LEFT JOIN news n USING (batch_at)
