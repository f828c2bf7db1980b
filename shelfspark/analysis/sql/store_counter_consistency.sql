-- The growth of each store's cumulative counters against what its three-day counters imply.
WITH days AS (
    SELECT prd_id, url, option_name, crawling_date, max(sales_3days) AS recent, max(sales_6months) AS counter
    FROM sales_counters
    GROUP BY ALL
)
SELECT coalesce(nullif(split_part(d.url, '/', 4), ''), 'unknown') AS store, count(*) AS periods,
       sum(d.counter - earlier.counter)::BIGINT AS counted,
       sum((d.recent + earlier.recent) * (d.crawling_date - earlier.crawling_date)) / 6 AS implied,
       counted / nullif(implied, 0) AS ratio
FROM days d
ASOF JOIN days earlier
    ON d.prd_id = earlier.prd_id AND d.url = earlier.url AND d.option_name = earlier.option_name
    AND d.crawling_date > earlier.crawling_date
WHERE d.counter >= earlier.counter AND d.recent + earlier.recent >= 0
GROUP BY store
