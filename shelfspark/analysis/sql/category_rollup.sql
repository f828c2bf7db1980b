-- Counts and prices for every beginning of the category path.
WITH described AS (
    SELECT if(trim(ctg_1, E' \t\r\n') <> '', ctg_1, 'unknown') AS step_1,
           if(trim(ctg_2, E' \t\r\n') <> '', ctg_2, 'unknown') AS step_2,
           if(trim(ctg_3, E' \t\r\n') <> '', ctg_3, 'unknown') AS step_3,
           if(trim(ctg_4, E' \t\r\n') <> '', ctg_4, 'unknown') AS step_4,
           nullif(lower(trim(brand, E' \t\r\n')), '') AS brand_key, if(price > 0, price, NULL) AS price,
           (SELECT count(DISTINCT option_name) FROM product_options o WHERE o.prd_id = p.prd_id) AS options
    FROM products p
)
SELECT (4 - bit_count(grouping(step_1, step_2, step_3, step_4)))::INT AS level,
       coalesce(step_1, '') AS ctg_1, coalesce(step_2, '') AS ctg_2,
       coalesce(step_3, '') AS ctg_3, coalesce(step_4, '') AS ctg_4,
       count(*) AS products, count(DISTINCT brand_key) AS brands, sum(options)::BIGINT AS options,
       min(price) AS min_price, median(price) AS median_price, max(price) AS max_price
FROM described
GROUP BY ROLLUP (step_1, step_2, step_3, step_4)
HAVING count(*) > 0
