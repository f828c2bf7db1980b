-- uses: review_sentiment_tags
WITH RECURSIVE sentences AS (
    SELECT review_id, sentence_no, list_transform(regexp_extract_all(sentence, '\pL+'), lambda run: lower(run)) AS words
    FROM reviews, unnest(regexp_split_to_array(nfc_normalize(review_text), '[.!?\n]'))
        WITH ORDINALITY AS parts (sentence, sentence_no)
), word_starts AS (
    SELECT *, array_to_string(words[place:], ' ') AS ahead
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM sentences)
), longest_hits AS (
    SELECT review_id, sentence_no, place, place + len(string_split(rtrim(word), ' ')) AS after,
           coalesce(weight, 0)::BIGINT AS weight, words[greatest(place - 2, 1):place - 1] AS before,
           list_has_any(before, ['정말', '너무', '아주']) AS is_stressed,
           list_has_any(before, ['안', '못', 'not']) OR starts_with(coalesce(words[after], ''), '않') AS is_negated
    FROM word_starts JOIN lexicon ON ahead[1] = word[1] AND starts_with(ahead, word)
    QUALIFY row_number() OVER (PARTITION BY review_id, sentence_no, place ORDER BY length(word) DESC) = 1
), scanned AS (
    SELECT review_id, sentence_no, 0::BIGINT AS place, 1::BIGINT AS after FROM sentences
    UNION ALL
    SELECT review_id, sentence_no, min(hit.place), arg_min(hit.after, hit.place)
    FROM scanned JOIN longest_hits hit USING (review_id, sentence_no)
    WHERE hit.place >= scanned.after
    GROUP BY review_id, sentence_no
), matched AS (
    SELECT * FROM longest_hits SEMI JOIN scanned USING (review_id, sentence_no, place)
), scored AS (
    SELECT review_id, count(place) AS matches, count(*) FILTER (is_negated) AS negated,
           coalesce(sum(weight * if(is_stressed, 2, 1) * if(is_negated, -1, 1)), 0)::BIGINT AS score, tag AS plain_tag
    FROM review_sentiment_tags LEFT JOIN matched USING (review_id)
    GROUP BY review_id, tag
)
SELECT review_id, matches, negated, score,
       CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS tag, plain_tag
FROM scored
