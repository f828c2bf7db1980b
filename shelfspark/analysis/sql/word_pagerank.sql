-- uses: word_links
WITH RECURSIVE ranks AS (
    SELECT word, sum(together)::BIGINT AS strength, 1 / count(*) OVER () AS pagerank, count(*) OVER () AS n, 0 AS step
    FROM word_links
    GROUP BY word
    UNION ALL
    SELECT partner, sum(together)::BIGINT, 0.15 / n + 0.85 * sum(pagerank * together / strength), n, step + 1
    FROM ranks JOIN word_links USING (word)
    WHERE step < 20
    GROUP BY partner, n, step
)
SELECT word, strength, pagerank FROM ranks WHERE step = 20
