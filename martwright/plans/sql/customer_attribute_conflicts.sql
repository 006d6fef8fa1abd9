WITH {loaded_fact}
SELECT customer_id, COUNT(DISTINCT region) AS distinct_regions, COUNT(DISTINCT channel) AS distinct_channels,
       COUNT(*) AS valid_rows
FROM valid WHERE customer_id IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT region) > 1 OR COUNT(DISTINCT channel) > 1
