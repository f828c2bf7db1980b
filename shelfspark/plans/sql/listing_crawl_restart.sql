-- uses: listing_crawl_load, unbroken_pages
SELECT ctg_id, product_set, item.is_done IS NOT TRUE AS was_pending,
       item.is_done IS TRUE OR answered IS TRUE AS is_done,
       count(position) AS saved_rows, count(DISTINCT crawl_date) AS saved_days
FROM work_list item
LEFT JOIN (SELECT DISTINCT ctg_id, product_set, true AS answered FROM unbroken_pages) USING (ctg_id, product_set)
LEFT JOIN listing_crawl_load USING (ctg_id, product_set)
GROUP BY ALL
