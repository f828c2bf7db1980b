-- uses: page_answers
SELECT * FROM page_answers
WHERE page_no BETWEEN 1 AND 10
QUALIFY count(*) OVER (PARTITION BY ctg_id, product_set, crawl_date ORDER BY page_no) = page_no
