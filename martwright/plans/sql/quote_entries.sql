-- Every landed quote payload once per fetch_id, with its verdict, and the
-- typed entries of the accepted ones.
payloads AS (
    SELECT fetch_id, symbol, fetched_at, body FROM quote_payloads
    QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY fetched_at) = 1
),
parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM payloads
),
with_series AS (
    SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN json_extract(j, '$."Time Series (Daily)"') END AS series
    FROM parsed
),
entries AS (
    SELECT fetch_id, symbol, fetched_at, k,
           TRY_STRPTIME(k, '%Y-%m-%d') AS date,
           TRY_CAST(json_extract_string(series, '$."' || k || '"."1. open"') AS DOUBLE) AS open,
           TRY_CAST(json_extract_string(series, '$."' || k || '"."2. high"') AS DOUBLE) AS high,
           TRY_CAST(json_extract_string(series, '$."' || k || '"."3. low"') AS DOUBLE) AS low,
           TRY_CAST(json_extract_string(series, '$."' || k || '"."4. close"') AS DOUBLE) AS close,
           TRY_CAST(json_extract_string(series, '$."' || k || '"."5. volume"') AS BIGINT) AS volume
    FROM with_series, unnest(json_keys(series)) AS t(k)
    WHERE json_type(series) = 'OBJECT'
),
entry_counts AS (
    SELECT fetch_id, COUNT(*) AS n,
           bool_and(date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
                    AND close IS NOT NULL AND volume IS NOT NULL) AS all_ok
    FROM entries GROUP BY 1
),
verdicts AS (
    SELECT p.fetch_id, p.symbol, p.fetched_at, p.body, COALESCE(c.n, 0) AS n,
           CASE WHEN p.j IS NULL THEN 'malformed_json'
                WHEN json_type(p.j) <> 'OBJECT' OR p.series IS NULL THEN 'no_series'
                WHEN json_type(p.series) <> 'OBJECT' THEN 'bad_number'
                WHEN COALESCE(c.n, 0) = 0 THEN 'no_series'
                WHEN NOT c.all_ok THEN 'bad_number' END AS reason
    FROM with_series p LEFT JOIN entry_counts c USING (fetch_id)
),
quote_rows AS (
    SELECT e.fetch_id, e.symbol, e.date, e.open, e.high, e.low, e.close, e.volume, e.fetched_at
    FROM entries e JOIN verdicts v USING (fetch_id) WHERE v.reason IS NULL
)
