WITH {loaded_fact},
months AS (
    SELECT region, year(date) AS y, month(date) AS m, SUM(revenue_usd) AS rev
    FROM loaded_fact WHERE region IS NOT NULL AND region <> 'Unknown' GROUP BY 1, 2, 3
), ranked AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY y DESC, m DESC) AS i FROM months),
two AS (
    SELECT region,
           MAX(CASE WHEN i = 1 THEN y END) AS y, MAX(CASE WHEN i = 1 THEN m END) AS m,
           SUM(CASE WHEN i = 1 THEN rev END) AS cur,
           COALESCE(SUM(CASE WHEN i = 2 THEN rev END), 0.0) AS prev
    FROM ranked GROUP BY region
)
SELECT region AS region_name, CAST(y AS INTEGER) AS current_year, CAST(m AS INTEGER) AS current_month,
       cur AS current_revenue, prev AS previous_revenue,
       CASE WHEN prev > 0 THEN (cur - prev) / prev * 100 ELSE 0.0 END AS change_pct
FROM two
