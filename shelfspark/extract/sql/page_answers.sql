-- uses: good_responses
SELECT * FROM good_responses
WHERE attempt <= 10
QUALIFY row_number() OVER (PARTITION BY ctg_id, product_set, crawl_date, page_no ORDER BY attempt, resp_id) = 1
