WITH {quote_entries}
SELECT fetch_id, symbol, date, open, high, low, close, volume FROM quote_rows
