-- uses: identified_reviews, dated_reviews, review_sentiment_tags, branded_products
SELECT brand_key, week_start, count(*) FILTER (score > 0) AS positive, count(*) FILTER (score < 0) AS negative,
       count(*) FILTER (score = 0) AS neutral, sum(score)::BIGINT AS score_sum
FROM dated_reviews
JOIN review_sentiment_tags USING (review_id, prd_id)
JOIN branded_products USING (prd_id)
WHERE review_id IN (SELECT min(review_id) FROM identified_reviews GROUP BY review_key)
GROUP BY brand_key, week_start
