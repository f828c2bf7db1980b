-- uses: recrawl_budget_plan
WITH crawls AS (
    SELECT ctg_id, product_set, pages, crawl_no, change_rate * 28 / 7 AS changes,
           listed * changes / ((crawl_no + changes) * (crawl_no - 1 + changes)) / pages AS gain_per_request
    FROM recrawl_budget_plan
    JOIN generate_series(1, 28) numbers (crawl_no) ON listed > 0
), affordable AS (
    SELECT * FROM crawls
    QUALIFY sum(pages) OVER (ORDER BY gain_per_request DESC, ctg_id, product_set, crawl_no)
        <= (SELECT sum(pages) * 2 FROM recrawl_budget_plan)
), dated AS (
    SELECT ctg_id, product_set, pages,
           ((crawl_no - 1) * 28 + ('0x' || left(sha256(ctg_id || ':' || product_set), 8))::BIGINT % 28)
               // count(*) OVER (PARTITION BY ctg_id, product_set) + 1 AS day_no
    FROM affordable
)
SELECT ctg_id, product_set, page_no::INT AS page_no,
       'https://shop.example/api/category/' || ctg_param1 || '?catId=' || ctg_param2 || '&page=' || page_no
           || '&size=80&set=' || product_set || '&sort=rel' AS url,
       day_no::INT AS day_no
FROM dated
JOIN work_list USING (ctg_id, product_set)
JOIN generate_series(1, 10) numbers (page_no) ON page_no <= pages
