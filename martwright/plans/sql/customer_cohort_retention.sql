WITH {loaded_fact},
active AS (
    SELECT customer_id, year(date) * 100 + month(date) AS ym, SUM(revenue_usd) AS revenue
    FROM loaded_fact WHERE customer_id IS NOT NULL GROUP BY 1, 2
), cohort AS (SELECT customer_id, MIN(ym) AS cohort_ym FROM active GROUP BY 1)
SELECT CAST(c.cohort_ym // 100 AS INTEGER) AS cohort_year, CAST(c.cohort_ym % 100 AS INTEGER) AS cohort_month,
       CAST((a.ym // 100) * 12 + a.ym % 100 - ((c.cohort_ym // 100) * 12 + c.cohort_ym % 100) AS INTEGER) AS months_since,
       COUNT(*) AS active_customers, SUM(a.revenue) AS revenue
FROM active a JOIN cohort c USING (customer_id)
GROUP BY 1, 2, 3
