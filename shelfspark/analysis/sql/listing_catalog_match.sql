-- uses: page_answers, listing_entries
WITH listed AS (
    SELECT title, count(*) AS sightings, max(crawl_date) AS last_seen,
           list(low_price ORDER BY crawl_date DESC, resp_id DESC, position)[1] AS listed_price
    FROM page_answers JOIN listing_entries USING (resp_id)
    WHERE product_set = 'model' AND trim(title, E' \t\r\n') <> ''
    GROUP BY title
), named AS (
    SELECT name AS title, count(*) AS namesakes, min(prd_id) AS prd_id FROM products GROUP BY name
)
SELECT listed.*, coalesce(namesakes, 0) AS namesakes, prd_id, if(price > 0, listed_price - price, NULL) AS price_gap
FROM listed LEFT JOIN named USING (title) LEFT JOIN products USING (prd_id)
