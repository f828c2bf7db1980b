-- uses: review_words
SELECT word, count(*) AS occurrences, count(DISTINCT review_id) AS texts
FROM review_words
GROUP BY word
