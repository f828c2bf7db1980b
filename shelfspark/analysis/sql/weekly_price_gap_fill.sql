-- uses: day_prices
WITH calendar AS (
    SELECT prd_id,
           unnest(generate_series(min(week_start), (SELECT max(week_start) FROM day_prices), INTERVAL 7 DAY))::DATE
               AS week_start
    FROM day_prices
    GROUP BY prd_id
)
SELECT c.prd_id, c.week_start, d.price, d.price_date AS observed_on, d.price_date < c.week_start AS is_filled
FROM calendar c
ASOF JOIN day_prices d ON d.prd_id = c.prd_id AND c.week_start + 6 >= d.price_date
