-- uses: sentence_word_edges
SELECT word_a AS word, word_b AS partner, together, dice FROM sentence_word_edges
UNION ALL
SELECT word_b, word_a, together, dice FROM sentence_word_edges
