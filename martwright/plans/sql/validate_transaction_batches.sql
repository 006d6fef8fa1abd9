WITH b AS (
    SELECT ingested_at, COUNT(*) AS n,
           COUNT(*) FILTER (WHERE transaction_id IS NULL OR date IS NULL OR revenue_usd IS NULL) AS null_f,
           COUNT(revenue_usd) AS rev_c,
           COUNT(*) FILTER (WHERE isnan(revenue_usd) OR revenue_usd <= 0 OR revenue_usd >= 1000000) AS rev_f,
           COUNT(date) AS date_c,
           COUNT(*) FILTER (WHERE date > CAST(CAST(ingested_at AS DATE) AS TIMESTAMP)
                            OR date < CAST(CAST(ingested_at AS DATE) - INTERVAL 5 YEAR AS TIMESTAMP)) AS date_f,
           COUNT(*) FILTER (WHERE customer_id IS NULL OR regexp_full_match(customer_id, '[\x{0020}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]*')) AS cust_f
    FROM raw_transactions GROUP BY 1
), d AS (
    SELECT ingested_at, COUNT(*) AS dup_f FROM (
        SELECT ingested_at, transaction_id FROM raw_transactions WHERE transaction_id IS NOT NULL
        GROUP BY 1, 2 HAVING COUNT(*) > 1) GROUP BY 1
), long AS (
    SELECT ingested_at, 'null_critical_columns' AS check_name, n AS c, null_f AS f FROM b
    UNION ALL SELECT ingested_at, 'invalid_revenue_range', rev_c, rev_f FROM b
    UNION ALL SELECT b.ingested_at, 'duplicate_transaction_id', n, COALESCE(d.dup_f, 0) FROM b LEFT JOIN d USING (ingested_at)
    UNION ALL SELECT ingested_at, 'invalid_date_range', date_c, date_f FROM b
    UNION ALL SELECT ingested_at, 'missing_customer_id', n, cust_f FROM b
)
SELECT 'RUN-' || strftime(ingested_at, '%Y%m%d%H%M%S') AS run_id, check_name,
       CAST(c AS BIGINT) AS records_checked, CAST(f AS BIGINT) AS records_failed,
       CASE WHEN c > 0 THEN f * 100.0 / c ELSE 0.0 END AS failure_rate, ingested_at AS run_at
FROM long
