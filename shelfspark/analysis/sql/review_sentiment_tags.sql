-- uses: review_words
SELECT review_id, prd_id, coalesce(sum(weight), 0)::BIGINT AS score,
       count(*) FILTER (weight > 0) AS positive_hits, count(*) FILTER (weight < 0) AS negative_hits,
       CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS tag
FROM reviews
LEFT JOIN review_words USING (review_id)
LEFT JOIN lexicon USING (word)
GROUP BY review_id, prd_id
