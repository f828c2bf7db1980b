-- uses: unbroken_pages, listing_entries
SELECT ctg_id, product_set, crawl_date, page_no, position,
       if(trim(ctg_name_eng, E' \t\r\n') <> '', ctg_name_eng, 'unknown') AS category,
       strftime(crawl_date, 'Y%Y') AS year_label, strftime(crawl_date, 'W%V') AS week_label,
       item_id, title, brand, low_price
FROM work_list JOIN unbroken_pages USING (ctg_id, product_set) JOIN listing_entries USING (resp_id)
WHERE is_done IS NOT TRUE
