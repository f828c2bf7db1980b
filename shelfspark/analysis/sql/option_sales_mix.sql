-- uses: weekly_sales_deltas
WITH observations AS (
    SELECT prd_id, option_name, units AS sold FROM weekly_sales_deltas WHERE units IS NOT NULL
    UNION ALL BY NAME
    SELECT prd_id, coalesce(review_option, '') AS option_name, review_id, review_rate FROM reviews
)
SELECT prd_id, option_name, sum(sold)::BIGINT AS units,
       units / nullif(sum(sum(sold)) OVER (PARTITION BY prd_id), 0) AS unit_share,
       count(review_id) AS reviews, avg(review_rate) FILTER (review_rate BETWEEN 1 AND 5) AS avg_rate
FROM observations
GROUP BY prd_id, option_name
