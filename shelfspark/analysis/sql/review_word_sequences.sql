-- Each step keeps, for every frequent phrase, where it first ends in every sentence that holds it.
WITH RECURSIVE occurrences AS (
    SELECT review_id, sentence_no, generate_subscripts(runs, 1) AS place, lower(unnest(runs)) AS word
    FROM (
        SELECT review_id, sentence_no, regexp_extract_all(sentence, '\pL+') AS runs
        FROM reviews, unnest(regexp_split_to_array(review_text, '[.!?\n]'))
            WITH ORDINALITY AS parts (sentence, sentence_no)
    )
), least_support AS (
    SELECT greatest(5, count(DISTINCT review_id) / 2000) FROM occurrences
), held AS (
    SELECT word AS phrase, 1 AS words, review_id, sentence_no, min(place) AS ends_at, NULL::BIGINT AS prefix_texts,
           count(DISTINCT review_id) OVER (PARTITION BY word) AS texts
    FROM occurrences
    GROUP BY word, review_id, sentence_no
    QUALIFY texts >= (FROM least_support)
    UNION ALL
    SELECT phrase || ' ' || word, words + 1, review_id, sentence_no, min(place), texts,
           count(DISTINCT review_id) OVER (PARTITION BY phrase, word) AS longer_texts
    FROM held JOIN occurrences USING (review_id, sentence_no)
    WHERE place > ends_at
    GROUP BY phrase, word, words, texts, review_id, sentence_no
    QUALIFY longer_texts >= (FROM least_support)
)
SELECT DISTINCT phrase, words, texts, texts / prefix_texts AS confidence FROM held WHERE words > 1
