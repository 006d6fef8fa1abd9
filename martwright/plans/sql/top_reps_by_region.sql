WITH {loaded_fact},
per_rep AS (
    SELECT region AS region_name, rep_id, SUM(revenue_usd) AS revenue, COUNT(*) AS deals
    FROM loaded_fact WHERE region IS NOT NULL AND rep_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY region_name ORDER BY revenue DESC, rep_id) AS rank FROM per_rep
)
SELECT region_name, CAST(rank AS INTEGER) AS rank, rep_id, revenue, deals FROM ranked WHERE rank <= 3
