-- Every landed indicator page once per page_id, with its verdict, and the
-- typed records with a value of the pages that count.
pages AS (
    SELECT page_id, fetched_at, body FROM indicator_pages
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY fetched_at) = 1
),
page_json AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM pages
),
page_parts AS (
    SELECT *,
           CASE WHEN json_type(j) = 'ARRAY' AND json_type(json_extract(j, '$[1]')) = 'ARRAY'
                THEN json_extract(j, '$[1]') END AS recs,
           TRY_CAST(json_extract_string(j, '$[0].page') AS BIGINT) AS page_no
    FROM page_json
),
records AS (
    SELECT page_id, page_no, fetched_at, rec
    FROM page_parts, unnest(CAST(recs AS JSON[])) AS t(rec)
    WHERE recs IS NOT NULL
),
typed_records AS (
    SELECT page_id, page_no, fetched_at,
           json_extract_string(rec, '$.countryiso3code') AS country_code,
           make_timestamp(TRY_CAST(json_extract_string(rec, '$.date') AS BIGINT), 1, 1, 0, 0, 0) AS date,
           TRY_CAST(json_extract_string(rec, '$.value') AS DOUBLE) AS gdp_growth
    FROM records
),
page_verdicts AS (
    SELECT p.page_id, p.fetched_at, p.body, p.page_no,
           CASE WHEN p.j IS NULL THEN 'malformed_json'
                WHEN p.recs IS NULL THEN 'no_records'
                WHEN NOT EXISTS (SELECT 1 FROM typed_records r WHERE r.page_id = p.page_id AND r.gdp_growth IS NOT NULL)
                THEN 'all_null' END AS reason
    FROM page_parts p
),
indicator_rows AS (
    SELECT * FROM typed_records WHERE gdp_growth IS NOT NULL
)
