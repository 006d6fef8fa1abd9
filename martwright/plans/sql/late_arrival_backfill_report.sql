WITH v AS (
    SELECT *, CAST(date AS DATE) < CAST(ingested_at AS DATE) - INTERVAL 7 DAY AS late,
           date > ingested_at AS future
    FROM raw_transactions
    WHERE transaction_id IS NOT NULL AND date IS NOT NULL AND revenue_usd IS NOT NULL
      AND NOT isnan(revenue_usd) AND revenue_usd > 0 AND revenue_usd < 1000000
)
SELECT ingested_at AS batch_at,
       COUNT(*) FILTER (WHERE late) AS late_rows,
       COALESCE(SUM(revenue_usd) FILTER (WHERE late), 0.0) AS late_revenue,
       COUNT(*) FILTER (WHERE future) AS future_rows,
       COALESCE(SUM(revenue_usd) FILTER (WHERE future), 0.0) AS future_revenue,
       MIN(CAST(date AS DATE)) FILTER (WHERE late) AS oldest_day
FROM v WHERE late OR future GROUP BY 1
