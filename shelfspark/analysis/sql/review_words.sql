-- Every occurrence of a word in a review, with the number of its sentence.
SELECT review_id, sentence_no, lower(unnest(regexp_extract_all(sentence, '\p{L}+'))) AS word
FROM (
    SELECT review_id, unnest(sentences) AS sentence, generate_subscripts(sentences, 1) AS sentence_no
    FROM (SELECT review_id, regexp_split_to_array(review_text, '[.!?\n]') AS sentences FROM reviews)
)
