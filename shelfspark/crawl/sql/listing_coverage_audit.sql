-- uses: page_answers, listing_entries
WITH planned AS (
    SELECT ctg_id, product_set, crawl_date, total AS first_total, pages.page_no
    FROM (SELECT DISTINCT ctg_id, product_set, crawl_date FROM listing_responses)
    LEFT JOIN (SELECT * FROM page_answers WHERE page_no = 1) USING (ctg_id, product_set, crawl_date)
    JOIN generate_series(1, 10) pages (page_no) ON pages.page_no = 1 OR (pages.page_no - 1) * 80 < total
)
SELECT ctg_id, product_set, crawl_date, first_total AS total, max(page_no)::INT AS planned_pages,
       coalesce(string_agg(page_no, ',' ORDER BY page_no) FILTER (resp_id IS NULL), '') AS missing_pages,
       if(first_total > 800, 800, first_total) AS expected_entries, count(position) AS entries,
       count(DISTINCT item_id) AS distinct_items,
       coalesce(missing_pages = '' AND distinct_items >= expected_entries, false) AS is_complete
FROM planned
LEFT JOIN page_answers USING (ctg_id, product_set, crawl_date, page_no)
LEFT JOIN listing_entries USING (resp_id)
GROUP BY ctg_id, product_set, crawl_date, first_total
