WITH {quote_entries}, {indicator_records},
numbered AS (
    SELECT fetched_at, COALESCE(page_no, -page_id) AS pn, MIN(page_id) AS page_id FROM page_parts GROUP BY 1, 2
),
run_counts AS (
    SELECT r.fetched_at, COUNT(*) AS n FROM indicator_rows r JOIN numbered n ON r.page_id = n.page_id GROUP BY 1
),
runs AS (SELECT DISTINCT fetched_at FROM indicator_pages)
SELECT ingested_at AS run_timestamp, 'pos_transactions' AS source, COUNT(*) AS records_loaded, 'Success' AS status
FROM raw_transactions GROUP BY 1
UNION ALL
SELECT fetched_at, 'daily_quotes', CASE WHEN reason IS NULL THEN n ELSE 0 END,
       CASE WHEN reason IS NULL AND n > 0 THEN 'Success' ELSE 'Failed: ' || COALESCE(reason, 'no rows') END
FROM verdicts
UNION ALL
SELECT r.fetched_at, 'gdp_indicators', COALESCE(c.n, 0),
       CASE WHEN COALESCE(c.n, 0) > 0 THEN 'Success' ELSE 'Failed: no records with a value' END
FROM runs r LEFT JOIN run_counts c USING (fetched_at)
