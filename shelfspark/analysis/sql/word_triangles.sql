-- uses: word_links
WITH corners AS (
    SELECT unnest([ab.word, bc.word, bc.partner]) AS word
    FROM word_links ab
    JOIN word_links bc ON bc.word = ab.partner
    JOIN word_links ac ON ac.word = ab.word AND ac.partner = bc.partner
    WHERE ab.word < ab.partner AND bc.word < bc.partner
)
SELECT word, degree, coalesce(found, 0) AS triangles,
       if(degree > 1, 2 * triangles / (degree * (degree - 1)), 0) AS clustering
FROM (SELECT word, count(*) AS degree FROM word_links GROUP BY word)
LEFT JOIN (SELECT word, count(*) AS found FROM corners GROUP BY word) USING (word)
