-- uses: review_words, dated_reviews
WITH counts AS (
    SELECT week_start, word, count(DISTINCT review_id) AS reviews
    FROM review_words JOIN dated_reviews USING (review_id)
    GROUP BY ALL
), compared AS (
    SELECT c.*, coalesce(earlier.reviews, 0) AS reviews_before, c.reviews / (reviews_before + 1) AS growth
    FROM counts c
    LEFT JOIN counts earlier ON earlier.word = c.word AND earlier.week_start = c.week_start - 7
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, reviews DESC, word)::INT AS place,
       word, reviews, reviews_before, growth
FROM compared
WHERE reviews >= 5 AND growth > 1
QUALIFY place <= 20
