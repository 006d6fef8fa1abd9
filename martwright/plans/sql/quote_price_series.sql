WITH {quote_entries}
SELECT symbol, date,
       arg_max(open, (fetched_at, fetch_id)) AS open, arg_max(high, (fetched_at, fetch_id)) AS high,
       arg_max(low, (fetched_at, fetch_id)) AS low, arg_max(close, (fetched_at, fetch_id)) AS close,
       arg_max(volume, (fetched_at, fetch_id)) AS volume,
       COUNT(*) AS fetches, MIN(close) <> MAX(close) AS restated
FROM quote_rows GROUP BY 1, 2
