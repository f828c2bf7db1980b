-- uses: page_answers, listing_entries
SELECT 'shop' AS site, ctg_id, product_set, crawl_date, page_no, position,
       if(trim(ctg_name_eng, E' \t\r\n') <> '', ctg_name_eng, 'unknown') AS category,
       strftime(crawl_date, 'Y%Y') AS year_label, strftime(crawl_date, 'W%V') AS week_label,
       item_id, title, brand, low_price,
       try_cast(regexp_extract(entry -> 'reviewCount', '^-?[0-9]+$') AS BIGINT) AS review_count,
       try_cast(regexp_extract(entry -> 'score', '^-?[0-9].*') AS DOUBLE) AS score,
       try_cast(regexp_extract(entry -> 'sellerCount', '^-?[0-9]+$') AS BIGINT) AS seller_count,
       try_cast(regexp_extract(entry -> 'shipFee', '^-?[0-9]+$') AS BIGINT) AS ship_fee,
       if(json_type(entry, '$.store.name') = 'VARCHAR', entry ->> '$.store.name', NULL) AS store_name,
       try_cast(regexp_extract(entry -> '$.store.grade', '^-?[0-9]+$') AS BIGINT) AS store_grade,
       if(json_type(entry, 'tags') = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(entry, '$.tags[*]')),
          coalesce(array_to_string(entry ->> '$.tags[*]', ','), ''), NULL) AS tags
FROM page_answers JOIN listing_entries USING (resp_id) LEFT JOIN work_list USING (ctg_id, product_set)
WHERE json_type(entry) = 'OBJECT'
