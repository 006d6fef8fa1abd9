WITH {loaded_fact}
SELECT transaction_id, date, region AS region_name, product_sku, channel, revenue_usd, units_sold
FROM loaded_fact
WHERE CAST(date AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'
  AND region IN ('EMEA', 'APAC') AND product_sku IS NOT NULL AND channel IN ('Web', 'Store')
