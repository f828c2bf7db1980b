-- uses: review_sentiment_tags, categorised_products
SELECT *, reviews / sum(reviews) OVER (PARTITION BY ctg_1, stars) AS share,
       tag = ['negative', 'negative', 'neutral', 'positive', 'positive'][stars] AS agrees
FROM (
    SELECT coalesce(p.ctg_1, 'unknown') AS ctg_1, floor(review_rate)::INT AS stars, tag, count(*) AS reviews
    FROM reviews
    JOIN review_sentiment_tags USING (review_id, prd_id)
    LEFT JOIN categorised_products p USING (prd_id)
    WHERE review_rate BETWEEN 1 AND 5
    GROUP BY ALL
)
