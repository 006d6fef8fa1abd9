WITH per_batch AS (
    SELECT customer_id, ingested_at, MAX(region) AS region, MAX(channel) AS acquisition_channel
    FROM raw_transactions
    WHERE transaction_id IS NOT NULL AND date IS NOT NULL AND revenue_usd IS NOT NULL
      AND NOT isnan(revenue_usd) AND revenue_usd > 0 AND revenue_usd < 1000000 AND customer_id IS NOT NULL
    GROUP BY 1, 2
), marked AS (
    SELECT *,
           row_number() OVER w = 1
           OR region IS DISTINCT FROM lag(region) OVER w
           OR acquisition_channel IS DISTINCT FROM lag(acquisition_channel) OVER w AS new_version
    FROM per_batch WINDOW w AS (PARTITION BY customer_id ORDER BY ingested_at)
), versions AS (
    SELECT customer_id, region, acquisition_channel, ingested_at AS valid_from,
           lead(ingested_at) OVER (PARTITION BY customer_id ORDER BY ingested_at) AS valid_to
    FROM marked WHERE new_version
)
SELECT customer_id, region, acquisition_channel, valid_from, valid_to, valid_to IS NULL AS is_current FROM versions
