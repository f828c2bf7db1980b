-- uses: word_counts
SELECT word, occurrences, (sum(occurrences) OVER ())::BIGINT AS total_words
FROM word_counts
QUALIFY occurrences * 1000 >= total_words
