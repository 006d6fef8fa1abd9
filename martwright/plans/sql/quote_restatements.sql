WITH {quote_entries}
SELECT symbol, date, COUNT(DISTINCT fetch_id) AS fetches, MIN(close) AS min_close, MAX(close) AS max_close,
       MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at
FROM quote_rows GROUP BY 1, 2
HAVING COUNT(DISTINCT fetch_id) >= 2 AND COUNT(DISTINCT close) > 1
