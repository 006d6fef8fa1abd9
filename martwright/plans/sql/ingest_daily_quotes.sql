WITH {quote_entries},
latest AS (
    SELECT symbol, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM verdicts WHERE reason IS NULL GROUP BY 1
)
SELECT q.symbol, q.date, q.open, q.high, q.low, q.close, q.volume
FROM quote_rows q JOIN latest l USING (fetch_id)
