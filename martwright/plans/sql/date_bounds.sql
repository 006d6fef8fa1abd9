WITH {loaded_fact}
SELECT COALESCE(MIN(CAST(date AS DATE)), DATE '2024-07-01' - INTERVAL 30 DAY)::DATE AS min_date,
       COALESCE(MAX(CAST(date AS DATE)), DATE '2024-07-01') AS max_date
FROM valid
