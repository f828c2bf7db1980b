-- uses: review_words, sentence_scores
SELECT prd_id, aspect, count(DISTINCT review_id) AS reviews, count(*) AS sentences,
       count(*) FILTER (score > 0) AS positive, count(*) FILTER (score < 0) AS negative, avg(score) AS avg_score
FROM (SELECT DISTINCT review_id, sentence_no, aspect FROM review_words JOIN lexicon USING (word))
JOIN sentence_scores USING (review_id, sentence_no)
JOIN reviews USING (review_id)
WHERE aspect IS NOT NULL
GROUP BY prd_id, aspect
