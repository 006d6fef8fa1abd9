SELECT transaction_id, date, customer_id, product_sku, region,
       CASE WHEN isnan(revenue_usd) THEN NULL ELSE revenue_usd END AS revenue_usd,
       units_sold, channel, rep_id, ingested_at
FROM raw_transactions
