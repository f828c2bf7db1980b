-- uses: day_prices
WITH calendar AS (
    SELECT prd_id,
           unnest(generate_series(min(price_date) FILTER (lowest_price > 0), max(price_date), INTERVAL 1 DAY))::DATE
               AS price_date
    FROM price_history
    GROUP BY prd_id
)
SELECT c.prd_id, c.price_date, d.price, d.price_date < c.price_date AS is_imputed,
       (c.price_date - d.price_date)::INT AS age_days
FROM calendar c
ASOF JOIN day_prices d ON d.prd_id = c.prd_id AND c.price_date >= d.price_date
