-- uses: unbroken_pages, listing_entries
WITH snapshots AS (
    SELECT ctg_id, product_set, date_trunc('week', crawl_date)::DATE AS week_start, max(crawl_date) AS crawl_date
    FROM unbroken_pages
    GROUP BY ALL
), ranks AS (
    SELECT ctg_id, product_set, week_start, item_id, min((page_no - 1) * 80 + position)::INT AS place
    FROM snapshots
    JOIN unbroken_pages USING (ctg_id, product_set, crawl_date)
    JOIN listing_entries USING (resp_id)
    WHERE item_id IS NOT NULL
    GROUP BY ALL
), compared_weeks AS (
    SELECT ctg_id, product_set, week_start FROM snapshots
    INTERSECT
    SELECT ctg_id, product_set, week_start + 7 FROM snapshots
)
SELECT ctg_id, product_set, week_start, item_id, ranks.place AS rank_now, earlier.place AS rank_before,
       CASE WHEN rank_before IS NULL THEN 'entered' WHEN rank_now IS NULL THEN 'left'
            WHEN rank_now < rank_before THEN 'up' WHEN rank_now > rank_before THEN 'down' ELSE 'same' END AS movement
FROM ranks
FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM ranks) earlier
    USING (ctg_id, product_set, week_start, item_id)
JOIN compared_weeks USING (ctg_id, product_set, week_start)
