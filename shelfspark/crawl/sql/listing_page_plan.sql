-- uses: good_responses
WITH totals AS (
    SELECT ctg_id, product_set, first(total ORDER BY started_at DESC, resp_id DESC) AS total
    FROM good_responses
    GROUP BY ALL
)
SELECT ctg_id, product_set, page_no::INT AS page_no, total,
       'https://shop.example/api/category/' || ctg_param1 || '?catId=' || ctg_param2 || '&page=' || page_no
           || '&size=80&set=' || product_set || '&sort=rel' AS url
FROM work_list
LEFT JOIN totals USING (ctg_id, product_set)
JOIN generate_series(1, 10) pages (page_no) ON (page_no - 1) * 80 < coalesce(total, 1)
WHERE is_done IS NOT TRUE
