-- uses: branded_products, weekly_sales_deltas
WITH reviewed AS (
    SELECT brand_key, count(*) AS reviews, avg(review_rate) FILTER (review_rate BETWEEN 1 AND 5) AS avg_rate
    FROM reviews JOIN branded_products USING (prd_id)
    GROUP BY brand_key
), sold AS (
    SELECT brand_key, sum(units) AS units FROM weekly_sales_deltas JOIN branded_products USING (prd_id) GROUP BY ALL
), brands AS (
    SELECT brand_key, count(*) AS products, coalesce(sum(heart), 0)::BIGINT AS hearts,
           coalesce(reviewed.reviews, 0) AS reviews, avg_rate, coalesce(sold.units, 0)::BIGINT AS units
    FROM branded_products LEFT JOIN reviewed USING (brand_key) LEFT JOIN sold USING (brand_key)
    GROUP BY ALL
)
SELECT *, units / nullif(sum(units) OVER (), 0) AS unit_share,
       (percent_rank() OVER (ORDER BY hearts) + percent_rank() OVER (ORDER BY reviews)
        + percent_rank() OVER (ORDER BY avg_rate NULLS FIRST) + percent_rank() OVER (ORDER BY units)) / 4 AS score
FROM brands
