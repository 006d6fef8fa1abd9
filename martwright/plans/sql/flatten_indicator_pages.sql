WITH {indicator_records}
SELECT page_id, country_code, date, gdp_growth FROM indicator_rows
