WITH {loaded_fact},
bought AS (
    SELECT DISTINCT customer_id, product_sku FROM loaded_fact
    WHERE product_sku IS NOT NULL AND NOT regexp_matches(customer_id, '^[\s\x0B\x{85}\p{Z}]*((?i)CU-WALKIN)?[\s\x0B\x{85}\p{Z}]*$')
),
buyers AS (SELECT product_sku, COUNT(*) AS n FROM bought GROUP BY 1),
pairs AS (
    SELECT a.product_sku, b.product_sku AS suggested_sku, COUNT(*) AS common_buyers
    FROM bought a JOIN bought b USING (customer_id) WHERE a.product_sku <> b.product_sku GROUP BY 1, 2
)
SELECT p.product_sku, CAST(row_number() OVER (PARTITION BY p.product_sku ORDER BY common_buyers DESC, s.n, suggested_sku) AS INTEGER) AS rank,
       suggested_sku, common_buyers, common_buyers / b.n AS confidence,
       common_buyers / b.n / (s.n / (SELECT COUNT(DISTINCT customer_id) FROM bought)) AS lift
FROM pairs p JOIN buyers b ON b.product_sku = p.product_sku JOIN buyers s ON s.product_sku = suggested_sku
QUALIFY rank <= 5
