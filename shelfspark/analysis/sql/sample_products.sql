-- The hundred products with the smallest draw for seed 42.
SELECT prd_id, row_number() OVER (ORDER BY sha256(prd_id || ':42'))::INT AS draw_no, name, url
FROM products
QUALIFY draw_no <= 100
