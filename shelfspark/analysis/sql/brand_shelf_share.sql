-- uses: unbroken_pages, listing_entries
WITH snapshots AS (
    SELECT ctg_id, product_set, date_trunc('week', crawl_date)::DATE AS week_start, max(crawl_date) AS crawl_date
    FROM unbroken_pages
    GROUP BY ALL
), first_entries AS (
    SELECT ctg_id, product_set, week_start, page_no, position,
           coalesce(lower(trim(brand, E' \t\r\n')), '') AS brand_key
    FROM snapshots
    JOIN unbroken_pages USING (ctg_id, product_set, crawl_date)
    JOIN listing_entries USING (resp_id)
    WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ctg_id, product_set, week_start, item_id ORDER BY page_no, position) = 1
), brands AS (
    SELECT if(trim(ctg_name_eng, E' \t\r\n') <> '', ctg_name_eng, 'unknown') AS category, product_set, week_start,
           brand_key, count(*) AS slots, count(*) FILTER (page_no = 1) AS first_page_slots,
           min((page_no - 1) * 80 + position)::INT AS best_rank
    FROM first_entries LEFT JOIN work_list USING (ctg_id, product_set)
    GROUP BY ALL
)
SELECT *, slots / sum(slots) OVER (PARTITION BY category, product_set, week_start) AS shelf_share FROM brands
