WITH {loaded_fact}
SELECT * REPLACE (CASE WHEN lower(regexp_replace(customer_id, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) NOT IN ('cu-00000000', 'cu-00000001')
                       THEN customer_id END AS customer_id)
FROM loaded_fact
