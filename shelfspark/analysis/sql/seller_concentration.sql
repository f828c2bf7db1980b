-- uses: weekly_sales_deltas, branded_products
WITH stores AS (
    SELECT brand_key, coalesce(nullif(split_part(s.url, '/', 4), ''), 'unknown') AS store, sum(units) AS sold,
           sum(units) / sum(sum(units)) OVER (PARTITION BY brand_key) AS fraction
    FROM weekly_sales_deltas s JOIN branded_products USING (prd_id)
    GROUP BY brand_key, store
    HAVING sold > 0
)
SELECT brand_key, count(*) AS stores, sum(sold)::BIGINT AS units, first(store ORDER BY sold DESC, store) AS top_store,
       max(fraction) AS top_share, sum(fraction * fraction) AS concentration
FROM stores
GROUP BY brand_key
