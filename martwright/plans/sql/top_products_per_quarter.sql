WITH {loaded_fact},
per_q AS (
    SELECT CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, product_sku,
           SUM(revenue_usd) AS total_revenue
    FROM loaded_fact WHERE product_sku IS NOT NULL GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year, quarter ORDER BY total_revenue DESC, product_sku) AS rank
    FROM per_q
)
SELECT year, quarter, CAST(rank AS INTEGER) AS rank, product_sku, total_revenue FROM ranked WHERE rank <= 5
