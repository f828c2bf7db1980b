-- uses: dated_reviews, branded_products
SELECT brand_key, week_start, count(*) AS reviews, avg(review_rate) AS avg_rate,
       avg((review_rate <= 2)::INT) AS low_share, (sum(count(*)) OVER four_weeks)::BIGINT AS reviews_4w,
       sum(sum(review_rate)) OVER four_weeks / sum(count(*)) OVER four_weeks AS avg_rate_4w
FROM dated_reviews JOIN branded_products USING (prd_id)
WHERE review_rate BETWEEN 1 AND 5
GROUP BY brand_key, week_start
WINDOW four_weeks AS (PARTITION BY brand_key ORDER BY week_start RANGE INTERVAL 21 DAY PRECEDING)
