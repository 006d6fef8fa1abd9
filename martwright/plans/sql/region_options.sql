WITH {loaded_fact}
SELECT DISTINCT region AS region_name FROM valid WHERE region IS NOT NULL AND region <> 'Unknown'
