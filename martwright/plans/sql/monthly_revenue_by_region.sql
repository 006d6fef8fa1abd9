WITH {loaded_fact}
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, region AS region_name,
       SUM(revenue_usd) AS total_revenue, CAST(SUM(units_sold) AS BIGINT) AS total_units
FROM loaded_fact WHERE region IS NOT NULL
GROUP BY 1, 2, 3
