-- uses: identified_reviews
WITH grouped AS (
    SELECT prd_id AS former_id, min(prd_id) OVER alike AS kept_id, count(*) OVER alike AS members,
           arg_max(name, (crawling_date, prd_id)) OVER alike AS name
    FROM products
    WINDOW alike AS (PARTITION BY url, if(trim(url, E' \t\r\n') = '', prd_id, NULL))
), children (kind, former_id, row_key) AS (
    SELECT 'option', prd_id, to_json(option_name) FROM product_options
    UNION ALL
    SELECT 'price', prd_id, to_json(price_date) FROM price_history
    UNION ALL
    SELECT 'counter', prd_id, json_array(crawling_date, url, option_name) FROM sales_counters
    UNION ALL
    SELECT 'review', prd_id, json_array(review_key.writer, review_key.written, review_key.title, review_key.body)
    FROM identified_reviews
), judged AS (
    SELECT *, former_id = min(former_id) OVER (PARTITION BY kind, kept_id, row_key) AS stays
    FROM grouped LEFT JOIN children USING (former_id)
)
SELECT kept_id AS prd_id, name, members,
       count(*) FILTER (stays AND kind = 'option') AS option_rows,
       count(*) FILTER (stays AND kind = 'price') AS price_rows,
       count(*) FILTER (stays AND kind = 'review') AS review_rows,
       count(*) FILTER (stays AND kind = 'counter') AS counter_rows,
       count(kind) FILTER (NOT stays) AS dropped_rows
FROM judged
GROUP BY ALL
