-- uses: word_counts, word_network_edges
SELECT word, occurrences, texts, count(partner) AS degree, coalesce(sum(together), 0)::BIGINT AS strength,
       first(partner ORDER BY together DESC, partner) AS top_partner
FROM word_counts
LEFT JOIN (
    SELECT word_a AS word, word_b AS partner, together FROM word_network_edges
    UNION ALL
    SELECT word_b, word_a, together FROM word_network_edges
) USING (word)
GROUP BY word, occurrences, texts
