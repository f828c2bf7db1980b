-- uses: review_words, word_counts
WITH uses AS (
    SELECT DISTINCT review_id, word, texts FROM review_words JOIN word_counts USING (word)
)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS together, a.texts AS texts_a, b.texts AS texts_b,
       ln(count(*) * (SELECT count(DISTINCT review_id) FROM uses) / (a.texts * b.texts)) AS pmi
FROM uses a JOIN uses b ON a.review_id = b.review_id AND a.word < b.word
GROUP BY a.word, b.word, a.texts, b.texts
HAVING together >= 5
