WITH {loaded_fact}
SELECT DISTINCT 'General' AS category FROM valid WHERE product_sku IS NOT NULL
