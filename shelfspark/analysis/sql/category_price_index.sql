-- uses: weekly_prices, categorised_products
SELECT *, 100 * product(ratio) OVER (PARTITION BY ctg_1 ORDER BY week_start) AS price_index
FROM (
    SELECT ctg_1, week_start, count(*) AS priced, count(price_change) AS matched,
           coalesce(geomean(last_price / (last_price - price_change)), 1) AS ratio
    FROM weekly_prices JOIN categorised_products USING (prd_id)
    GROUP BY ctg_1, week_start
)
