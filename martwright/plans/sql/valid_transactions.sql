SELECT * FROM raw_transactions
WHERE transaction_id IS NOT NULL AND date IS NOT NULL AND revenue_usd IS NOT NULL
  AND NOT isnan(revenue_usd) AND revenue_usd > 0 AND revenue_usd < 1000000
