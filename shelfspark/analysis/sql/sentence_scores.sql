-- uses: review_words
SELECT review_id, sentence_no, coalesce(sum(weight), 0) AS score
FROM review_words LEFT JOIN lexicon USING (word)
GROUP BY ALL
