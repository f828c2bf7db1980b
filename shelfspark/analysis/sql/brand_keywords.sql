-- uses: review_words, branded_products
WITH counts AS (
    SELECT brand_key, word, count(DISTINCT review_id) AS reviews, count(*) OVER (PARTITION BY word) AS brands
    FROM review_words JOIN reviews USING (review_id) JOIN branded_products USING (prd_id)
    GROUP BY brand_key, word
), weighted AS (
    SELECT *, reviews * ln((SELECT count(DISTINCT brand_key) FROM counts) / brands) AS weight FROM counts
)
SELECT brand_key, row_number() OVER (PARTITION BY brand_key ORDER BY round(weight, 6) DESC, word)::INT AS place,
       word, reviews, brands, weight
FROM weighted
WHERE reviews >= 2 AND weight > 0
QUALIFY place <= 10
