-- uses: word_links
WITH RECURSIVE strong AS (
    SELECT word, partner FROM word_links WHERE dice >= 0.2
), reach AS (
    SELECT word, partner FROM strong
    UNION
    SELECT reach.word, strong.partner FROM reach JOIN strong ON strong.word = reach.partner
)
SELECT word, min(partner) AS group_word, count(*) AS group_size, strong_links
FROM reach JOIN (SELECT word, count(*) AS strong_links FROM strong GROUP BY word) USING (word)
GROUP BY word, strong_links
