-- uses: review_words, word_counts, sentence_scores
WITH uses AS (
    SELECT DISTINCT review_id, sentence_no, word, texts FROM review_words JOIN word_counts USING (word)
)
SELECT a.word AS word_a, b.word AS word_b, count(DISTINCT review_id) AS together,
       2 * together / (a.texts + b.texts) AS dice, avg(score) AS tone
FROM uses a
JOIN uses b USING (review_id, sentence_no)
JOIN sentence_scores USING (review_id, sentence_no)
WHERE a.word < b.word
GROUP BY a.word, b.word, a.texts, b.texts
HAVING together >= 5
