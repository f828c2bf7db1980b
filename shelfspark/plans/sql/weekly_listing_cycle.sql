-- uses: unbroken_pages
WITH weeks AS (
    SELECT DISTINCT date_trunc('week', crawl_date)::DATE AS week_start FROM listing_responses
), crawled AS (
    SELECT date_trunc('week', crawl_date)::DATE AS week_start, ctg_id, product_set, sum(len(entries)) AS listed
    FROM unbroken_pages
    GROUP BY ALL
), items AS (
    SELECT week_start, ctg_id, product_set, listed,
           is_done IS NOT TRUE OR week_start > (SELECT min(week_start) FROM weeks) AS was_pending
    FROM weeks CROSS JOIN work_list LEFT JOIN crawled USING (week_start, ctg_id, product_set)
)
SELECT * EXCLUDE (listed), NOT was_pending OR listed IS NOT NULL AS is_done,
       if(was_pending, coalesce(listed, 0), 0)::BIGINT AS saved_rows,
       max(week_start) FILTER (was_pending AND listed IS NOT NULL)
           OVER (PARTITION BY ctg_id, product_set ORDER BY week_start) AS last_loaded_week
FROM items
