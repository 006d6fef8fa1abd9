WITH {indicator_records},
numbered AS (
    SELECT fetched_at, COALESCE(page_no, -page_id) AS pn, MIN(page_id) AS page_id FROM page_parts GROUP BY 1, 2
),
run_rows AS (
    SELECT r.* FROM indicator_rows r JOIN numbered n ON r.page_id = n.page_id
),
last_run AS (SELECT MAX(fetched_at) AS fetched_at FROM run_rows)
SELECT country_code, date, gdp_growth FROM run_rows WHERE fetched_at = (SELECT fetched_at FROM last_run)
