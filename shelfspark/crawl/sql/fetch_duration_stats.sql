-- The time from each page's first try to the end of its last, by category and page number.
WITH fetches AS (
    SELECT ctg_id, product_set, page_no,
           if(max(finished_at) >= min(started_at), (epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1e6, NULL)
               AS seconds
    FROM listing_responses
    GROUP BY ctg_id, product_set, crawl_date, page_no
)
SELECT if(trim(ctg_name_eng, E' \t\r\n') <> '', ctg_name_eng, 'unknown') AS category, page_no, count(*) AS fetches,
       count(seconds) AS timed, avg(seconds) AS avg_seconds, median(seconds) AS median_seconds,
       max(seconds) AS max_seconds
FROM fetches LEFT JOIN work_list USING (ctg_id, product_set)
GROUP BY ALL
