-- uses: identified_reviews, review_sentiment_tags
WITH new_reviews AS (
    SELECT min(review_id) AS review_id, date_trunc('week', review_key.written)::DATE AS week_start
    FROM identified_reviews
    GROUP BY review_key
    HAVING min(crawling_date) >= (SELECT date_trunc('week', max(crawling_date)) FROM reviews)
)
SELECT week_start, tag, count(*) AS reviews, count(DISTINCT prd_id) AS products, avg(score) AS avg_score
FROM new_reviews JOIN review_sentiment_tags USING (review_id)
GROUP BY week_start, tag
