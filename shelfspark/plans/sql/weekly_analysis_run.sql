-- uses: impute_product_fields, impute_prices_forward, review_sentiment_tags, weekly_product_facts, brand_evaluation, new_review_analysis, word_network_edges
SELECT 'impute_product_fields' AS stage, 1 AS stage_no, count(*) AS rows_written FROM impute_product_fields
UNION ALL SELECT 'impute_prices_forward', 2, count(*) FROM impute_prices_forward
UNION ALL SELECT 'review_sentiment_tags', 3, count(*) FROM review_sentiment_tags
UNION ALL SELECT 'weekly_product_facts', 4, count(*) FROM weekly_product_facts
UNION ALL SELECT 'brand_evaluation', 5, count(*) FROM brand_evaluation
UNION ALL SELECT 'new_review_analysis', 6, count(*) FROM new_review_analysis
UNION ALL SELECT 'word_network_edges', 7, count(*) FROM word_network_edges
