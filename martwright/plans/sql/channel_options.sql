WITH {loaded_fact}
SELECT DISTINCT channel FROM loaded_fact WHERE channel IS NOT NULL
