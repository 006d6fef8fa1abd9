WITH {loaded_fact},
products AS (SELECT product_sku, SUM(revenue_usd) AS revenue FROM loaded_fact WHERE product_sku IS NOT NULL GROUP BY 1),
ranked AS (
    SELECT *, row_number() OVER w AS rank, SUM(revenue) OVER w / SUM(revenue) OVER () * 100 AS cumulative_pct
    FROM products WINDOW w AS (ORDER BY round(revenue * 100) DESC, product_sku ROWS UNBOUNDED PRECEDING)
)
SELECT *, CASE WHEN COALESCE(lag(cumulative_pct) OVER (ORDER BY rank), 0) < 80 THEN 'A'
               WHEN lag(cumulative_pct) OVER (ORDER BY rank) < 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
