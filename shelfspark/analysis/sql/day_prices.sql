-- Each product's lowest price above 0 on every date that has one.
SELECT prd_id, price_date, date_trunc('week', price_date)::DATE AS week_start, min(lowest_price) AS price
FROM price_history
WHERE lowest_price > 0
GROUP BY ALL
