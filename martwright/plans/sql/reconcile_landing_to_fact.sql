WITH {loaded_fact},
landed AS (SELECT ingested_at, COUNT(*) AS n FROM raw_transactions GROUP BY 1),
sound AS (SELECT ingested_at, COUNT(*) AS n, SUM(revenue_usd) AS revenue FROM valid GROUP BY 1),
reps AS (
    SELECT ingested_at, COUNT(*) AS n, COUNT(*) FILTER (last_i = 1) AS standing, SUM(revenue_usd) FILTER (last_i = 1) AS revenue
    FROM ordered_reps GROUP BY 1
)
SELECT l.ingested_at AS batch_at, l.n AS rows_landed, l.n - COALESCE(s.n, 0) AS rejected_rows, COALESCE(s.n - r.n, 0) AS repeated_rows,
       COALESCE(r.n - r.standing, 0) AS overwritten_rows, COALESCE(r.standing, 0) AS standing_rows,
       COALESCE(s.revenue, 0) - COALESCE(r.revenue, 0) AS replaced_revenue, COALESCE(r.revenue, 0) AS standing_revenue
FROM landed l LEFT JOIN sound s USING (ingested_at) LEFT JOIN reps r USING (ingested_at)
