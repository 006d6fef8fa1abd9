WITH {loaded_fact}
SELECT rep_id, region AS region_name, COUNT(*) AS deals_closed, SUM(revenue_usd) AS total_revenue,
       CAST(SUM(units_sold) AS BIGINT) AS total_units
FROM loaded_fact WHERE region IS NOT NULL
GROUP BY 1, 2
