WITH {loaded_fact}
SELECT DISTINCT CAST(strftime(CAST(date AS DATE), '%Y%m%d') AS INTEGER) AS date_key, CAST(date AS DATE) AS date,
       CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(year(date) AS INTEGER) AS year, CAST(dayofweek(date) AS INTEGER) AS day_of_week
FROM valid
