WITH {loaded_fact},
spans AS (
    SELECT f.transaction_id, f.ingested_at AS first_batch_at, l.ingested_at AS last_batch_at,
           (SELECT COUNT(*) FROM batch_reps b WHERE b.transaction_id = f.transaction_id) AS batches,
           f.revenue_usd AS first_revenue, l.revenue_usd AS final_revenue,
           NOT (f.date IS NOT DISTINCT FROM l.date AND f.customer_id IS NOT DISTINCT FROM l.customer_id
                AND f.product_sku IS NOT DISTINCT FROM l.product_sku AND f.region IS NOT DISTINCT FROM l.region
                AND f.channel IS NOT DISTINCT FROM l.channel AND f.rep_id IS NOT DISTINCT FROM l.rep_id) AS attributes_changed
    FROM ordered_reps f JOIN ordered_reps l ON f.transaction_id = l.transaction_id AND l.last_i = 1
    WHERE f.first_i = 1
)
SELECT * FROM spans WHERE batches >= 2
