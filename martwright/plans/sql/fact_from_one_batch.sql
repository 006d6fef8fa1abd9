WITH valid AS (
    SELECT * FROM raw_transactions
    WHERE transaction_id IS NOT NULL AND date IS NOT NULL AND revenue_usd IS NOT NULL
      AND NOT isnan(revenue_usd) AND revenue_usd > 0 AND revenue_usd < 1000000
), best AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY date DESC NULLS LAST, revenue_usd DESC NULLS LAST, units_sold DESC NULLS LAST,
                 customer_id DESC NULLS LAST, product_sku DESC NULLS LAST, region DESC NULLS LAST,
                 channel DESC NULLS LAST, rep_id DESC NULLS LAST) AS rn
    FROM valid
)
SELECT transaction_id, date, CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, customer_id,
       product_sku, region, revenue_usd, units_sold, channel, rep_id
FROM best WHERE rn = 1
