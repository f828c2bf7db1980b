-- uses: day_prices
WITH weeks AS (
    SELECT prd_id, week_start, count(*) AS days, min(price) AS min_price, avg(price) AS avg_price,
           max(price) AS max_price, arg_max(price, price_date) AS last_price
    FROM day_prices
    GROUP BY ALL
)
SELECT w.*, w.last_price - earlier.last_price AS price_change
FROM weeks w
LEFT JOIN weeks earlier ON earlier.prd_id = w.prd_id AND earlier.week_start = w.week_start - 7
