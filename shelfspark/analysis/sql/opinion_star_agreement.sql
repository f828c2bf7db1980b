-- uses: opinion_phrase_sentiment
WITH rated AS (
    SELECT tag, plain_tag,
           CASE WHEN review_rate >= 4 THEN 'positive' WHEN review_rate < 3 THEN 'negative' ELSE 'neutral' END AS by_stars,
           unnest(['all', CASE WHEN negated > 0 THEN 'negation' WHEN matches > 0 THEN 'matches' ELSE 'nothing' END])
               AS found
    FROM opinion_phrase_sentiment JOIN reviews USING (review_id)
    WHERE review_rate BETWEEN 1 AND 5
)
SELECT found, count(*) AS reviews, count(*) FILTER (tag <> plain_tag) AS retagged,
       avg((tag = by_stars)::INT) AS phrase_agreement, avg((plain_tag = by_stars)::INT) AS plain_agreement
FROM rated
GROUP BY found
