WITH {loaded_fact}
SELECT * FROM loaded_fact
