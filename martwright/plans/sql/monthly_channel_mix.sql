WITH {loaded_fact},
m AS (
    SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, channel,
           SUM(revenue_usd) AS revenue
    FROM loaded_fact GROUP BY 1, 2, 3
)
SELECT year, month, channel, revenue, revenue / SUM(revenue) OVER (PARTITION BY year, month) * 100 AS share_pct
FROM m
