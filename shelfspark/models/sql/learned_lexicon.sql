-- uses: review_words
WITH labelled AS (
    SELECT review_id, review_rate >= 4 AS is_positive,
           count(*) FILTER (review_rate >= 4) OVER () AS all_positive,
           count(*) FILTER (review_rate <= 2) OVER () AS all_negative
    FROM reviews
    WHERE review_rate BETWEEN 1 AND 2 OR review_rate BETWEEN 4 AND 5
)
SELECT word, count(*) FILTER (is_positive) AS positive, count(*) FILTER (NOT is_positive) AS negative,
       ln((positive + 1) / (all_positive - positive + 1)) - ln((negative + 1) / (all_negative - negative + 1))
           AS log_odds,
       word IN (SELECT word FROM lexicon) AS in_lexicon
FROM labelled JOIN (SELECT DISTINCT review_id, word FROM review_words) USING (review_id)
GROUP BY word, all_positive, all_negative
HAVING count(*) >= 10
