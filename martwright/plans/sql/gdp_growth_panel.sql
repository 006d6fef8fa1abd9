WITH {indicator_records},
runs AS (
    SELECT country_code, CAST(year(date) AS INTEGER) AS year, fetched_at, gdp_growth FROM indicator_rows WHERE country_code <> ''
    QUALIFY row_number() OVER (PARTITION BY country_code, date, fetched_at ORDER BY page_id DESC, gdp_growth DESC) = 1
),
panel AS (
    SELECT country_code, year, arg_max(gdp_growth, fetched_at) AS gdp_growth, arg_min(gdp_growth, fetched_at) AS first_growth, COUNT(*) AS runs
    FROM runs GROUP BY 1, 2
)
SELECT p.*, p.gdp_growth - b.gdp_growth AS change, p.gdp_growth - median(p.gdp_growth) OVER (PARTITION BY p.year) AS vs_median
FROM panel p LEFT JOIN panel b ON b.country_code = p.country_code AND b.year = p.year - 1
