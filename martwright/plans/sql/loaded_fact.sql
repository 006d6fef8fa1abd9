-- The fact after loading every landing batch in order: per id, the
-- representative of its first batch gives the attributes and the
-- representative of its last batch gives the measures.
valid AS (
    SELECT * FROM raw_transactions
    WHERE transaction_id IS NOT NULL AND date IS NOT NULL AND revenue_usd IS NOT NULL
      AND NOT isnan(revenue_usd) AND revenue_usd > 0 AND revenue_usd < 1000000
),
batch_reps AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY transaction_id, ingested_at
            ORDER BY date DESC NULLS LAST, revenue_usd DESC NULLS LAST, units_sold DESC NULLS LAST,
                     customer_id DESC NULLS LAST, product_sku DESC NULLS LAST, region DESC NULLS LAST,
                     channel DESC NULLS LAST, rep_id DESC NULLS LAST) AS rn
        FROM valid) WHERE rn = 1
),
ordered_reps AS (
    SELECT *,
        row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) AS first_i,
        row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS last_i
    FROM batch_reps
),
loaded_fact AS (
    SELECT f.transaction_id, f.date, CAST(strftime(f.date, '%Y%m%d') AS INTEGER) AS date_key,
           f.customer_id, f.product_sku, f.region, l.revenue_usd, l.units_sold, f.channel, f.rep_id
    FROM ordered_reps f JOIN ordered_reps l ON f.transaction_id = l.transaction_id AND l.last_i = 1
    WHERE f.first_i = 1
)
