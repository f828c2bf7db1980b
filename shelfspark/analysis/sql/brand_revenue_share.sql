-- uses: weekly_sales_deltas, day_prices, branded_products
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY ctg_1, week_start), 0) AS revenue_share
FROM (
    SELECT ctg_1, s.week_start, brand_key, sum(s.units)::BIGINT AS units,
           coalesce(sum(s.units * d.price), 0)::BIGINT AS revenue,
           coalesce(sum(s.units) FILTER (d.price IS NULL), 0)::BIGINT AS unpriced_units
    FROM weekly_sales_deltas s
    JOIN branded_products USING (prd_id)
    ASOF LEFT JOIN day_prices d ON d.prd_id = s.prd_id AND s.week_start + 6 >= d.price_date
    WHERE s.units IS NOT NULL AND trim(ctg_1, E' \t\r\n') <> ''
    GROUP BY ctg_1, s.week_start, brand_key
)
