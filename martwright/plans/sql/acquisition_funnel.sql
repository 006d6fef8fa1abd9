WITH {loaded_fact},
first_batch AS (
    SELECT customer_id, MIN(ingested_at) AS b FROM valid WHERE customer_id IS NOT NULL GROUP BY 1
), members AS (
    SELECT v.customer_id, MAX(v.channel) AS acquisition_channel
    FROM valid v JOIN first_batch f ON v.customer_id = f.customer_id AND v.ingested_at = f.b
    GROUP BY 1
)
SELECT acquisition_channel, COUNT(*) AS users FROM members
WHERE acquisition_channel IS NOT NULL GROUP BY 1 ORDER BY users DESC, acquisition_channel
