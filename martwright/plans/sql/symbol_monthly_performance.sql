WITH {quote_entries},
days AS (
    SELECT * FROM quote_rows QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
returns AS (SELECT *, close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS r FROM days),
months AS (
    SELECT symbol, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, COUNT(*) AS trading_days,
           arg_min(open, date) AS open, MAX(high) AS high, MIN(low) AS low, arg_max(close, date) AS close,
           CAST(SUM(volume) AS BIGINT) AS volume, stddev_samp(r) * 100 AS volatility_pct
    FROM returns GROUP BY 1, 2, 3
)
SELECT symbol, year, month, trading_days, open, high, low, close, volume,
       (close / NULLIF(lag(close) OVER (PARTITION BY symbol ORDER BY year, month), 0) - 1) * 100 AS return_pct, volatility_pct
FROM months
