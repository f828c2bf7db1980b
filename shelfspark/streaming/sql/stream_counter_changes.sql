-- Each series' counter on its latest date, compared with that on the date before.
SELECT prd_id, url, option_name, crawling_date AS last_date, counter, lag(crawling_date) OVER series AS previous_date,
       if(counter >= lag(counter) OVER series, counter - lag(counter) OVER series, NULL) AS units,
       coalesce(counter < lag(counter) OVER series, false) AS is_reset
FROM (SELECT prd_id, url, option_name, crawling_date, max(sales_6months) AS counter FROM sales_counters GROUP BY ALL)
WHERE counter IS NOT NULL
WINDOW series AS (PARTITION BY prd_id, url, option_name ORDER BY crawling_date)
QUALIFY lead(crawling_date) OVER series IS NULL
