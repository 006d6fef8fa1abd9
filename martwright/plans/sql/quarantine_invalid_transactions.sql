SELECT *, CASE WHEN transaction_id IS NULL THEN 'null_id' WHEN date IS NULL THEN 'null_date'
               WHEN revenue_usd IS NULL THEN 'null_revenue' ELSE 'revenue_out_of_range' END AS reason
FROM raw_transactions
WHERE NOT (transaction_id IS NOT NULL AND date IS NOT NULL AND revenue_usd IS NOT NULL
           AND NOT isnan(revenue_usd) AND revenue_usd > 0 AND revenue_usd < 1000000)
