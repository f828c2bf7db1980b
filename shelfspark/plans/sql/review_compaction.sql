-- uses: identified_reviews
SELECT review_id, prd_id, crawling_date, count(*) OVER same_review AS copies,
       max(crawling_date) OVER same_review AS last_crawled
FROM identified_reviews
WINDOW same_review AS (PARTITION BY review_key)
QUALIFY row_number() OVER (PARTITION BY review_key ORDER BY crawling_date, review_id) = 1
