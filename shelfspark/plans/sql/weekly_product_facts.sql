-- uses: day_prices, weekly_sales_deltas, dated_reviews
WITH observations AS (
    SELECT prd_id, week_start, price AS day_price FROM day_prices
    UNION ALL BY NAME
    SELECT prd_id, week_start, units FROM weekly_sales_deltas
    UNION ALL BY NAME
    SELECT prd_id, week_start, review_id, review_rate FROM dated_reviews
)
SELECT prd_id, week_start, brand, ctg_1, min(day_price) AS min_price, sum(units)::BIGINT AS units,
       count(review_id) AS reviews, avg(review_rate) FILTER (review_rate BETWEEN 1 AND 5) AS avg_rate
FROM observations JOIN products USING (prd_id)
GROUP BY ALL
