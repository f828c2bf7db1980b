-- uses: branded_products, weekly_sales_deltas
WITH placed AS (
    SELECT '' AS market, brand_key, prd_id, heart FROM branded_products
    UNION ALL
    SELECT ctg_1, brand_key, prd_id, heart FROM branded_products WHERE trim(ctg_1, E' \t\r\n') <> ''
), reviewed AS (
    SELECT market, brand_key, count(*) AS reviews, avg(review_rate) FILTER (review_rate BETWEEN 1 AND 5) AS avg_rate
    FROM reviews JOIN placed USING (prd_id)
    GROUP BY ALL
), sold AS (
    SELECT market, brand_key, sum(units) AS units FROM weekly_sales_deltas JOIN placed USING (prd_id) GROUP BY ALL
), brands AS (
    SELECT market, brand_key, coalesce(sum(heart), 0)::BIGINT AS hearts, coalesce(reviewed.reviews, 0) AS reviews,
           avg_rate, coalesce(sold.units, 0)::BIGINT AS units
    FROM placed LEFT JOIN reviewed USING (market, brand_key) LEFT JOIN sold USING (market, brand_key)
    GROUP BY ALL
), compared AS (
    SELECT *, coalesce(round(avg_rate, 9), -1) AS rate FROM brands
), defeats AS (
    SELECT market, own.brand_key, rival.brand_key AS winner
    FROM compared own JOIN compared rival USING (market)
    WHERE rival.hearts >= own.hearts AND rival.reviews >= own.reviews AND rival.rate >= own.rate
      AND rival.units >= own.units
      AND (rival.hearts, rival.reviews, rival.rate, rival.units) <> (own.hearts, own.reviews, own.rate, own.units)
), first_winners AS (
    SELECT market, brand_key, min(winner) AS beaten_by
    FROM defeats ANTI JOIN (SELECT market, brand_key AS winner FROM defeats) USING (market, winner)
    GROUP BY ALL
)
SELECT brands.*, beaten_by IS NULL AS is_unbeaten, beaten_by
FROM brands LEFT JOIN first_winners USING (market, brand_key)
