-- uses: good_responses, listing_entries
SELECT resp_id, position, product_set, if(trim(ctg_name_eng, E' \t\r\n') <> '', ctg_name_eng, 'unknown') AS category,
       strftime(crawl_date, 'Y%Y') AS year_label, strftime(crawl_date, 'W%V') AS week_label, item_id, title, low_price
FROM good_responses JOIN listing_entries USING (resp_id) LEFT JOIN work_list USING (ctg_id, product_set)
