-- Missing prices and ratings filled with the mean of the category path, else of the top category.
WITH means AS (
    SELECT prd_id, known_price, known_rate,
           coalesce(avg(known_price) OVER same_path, avg(known_price) OVER same_top) AS mean_price,
           coalesce(avg(known_rate) OVER same_path, avg(known_rate) OVER same_top) AS mean_rate
    FROM (
        SELECT *, if(price > 0, price, NULL) AS known_price, if(rate BETWEEN 1 AND 5, rate, NULL) AS known_rate
        FROM products
    )
    WINDOW same_path AS (PARTITION BY ctg_1, ctg_2, ctg_3, ctg_4), same_top AS (PARTITION BY ctg_1)
)
SELECT prd_id,
       coalesce(known_price, mean_price) AS price, known_price IS NULL AND mean_price IS NOT NULL AS price_imputed,
       coalesce(known_rate, mean_rate) AS rate, known_rate IS NULL AND mean_rate IS NOT NULL AS rate_imputed
FROM means
