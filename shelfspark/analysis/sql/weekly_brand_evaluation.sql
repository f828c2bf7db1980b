-- uses: branded_products, dated_reviews, weekly_sales_deltas
WITH reviewed AS (
    SELECT week_start, brand_key, count(*) AS reviews, avg(review_rate) FILTER (review_rate BETWEEN 1 AND 5) AS avg_rate
    FROM dated_reviews JOIN branded_products USING (prd_id)
    GROUP BY ALL
), sold AS (
    SELECT week_start, brand_key, sum(units) AS units
    FROM weekly_sales_deltas JOIN branded_products USING (prd_id)
    WHERE units IS NOT NULL
    GROUP BY ALL
), measured AS (
    SELECT week_start, brand_key, hearts, coalesce(reviews, 0) AS reviews, avg_rate, coalesce(units, 0)::BIGINT AS units
    FROM (SELECT week_start FROM reviewed UNION SELECT week_start FROM sold)
    CROSS JOIN (SELECT brand_key, coalesce(sum(heart), 0)::BIGINT AS hearts FROM branded_products GROUP BY ALL)
    LEFT JOIN reviewed USING (week_start, brand_key)
    LEFT JOIN sold USING (week_start, brand_key)
), scored AS (
    SELECT *,
           (percent_rank() OVER (of_week ORDER BY hearts) + percent_rank() OVER (of_week ORDER BY reviews)
            + percent_rank() OVER (of_week ORDER BY round(avg_rate, 12) NULLS FIRST)
            + percent_rank() OVER (of_week ORDER BY units)) / 4 AS score
    FROM measured
    WINDOW of_week AS (PARTITION BY week_start)
), placed AS (
    SELECT *, (SELECT 1 + count(*) FROM scored WHERE week_start = own.week_start AND score > own.score + 1e-12) AS place
    FROM scored own
)
SELECT placed.*, earlier.score AS score_before, earlier.place AS place_before
FROM placed LEFT JOIN placed earlier ON (earlier.brand_key, earlier.week_start + 7) = (placed.brand_key, placed.week_start)
