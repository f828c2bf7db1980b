-- uses: weekly_sales_deltas, categorised_products
WITH ranked AS (
    SELECT ctg_1, week_start,
           row_number() OVER (PARTITION BY ctg_1, week_start ORDER BY sum(d.units) DESC, prd_id)::INT AS place,
           prd_id, name, sum(d.units)::BIGINT AS units
    FROM weekly_sales_deltas d JOIN categorised_products USING (prd_id)
    GROUP BY ctg_1, week_start, prd_id, name
    HAVING sum(d.units) > 0
)
SELECT r.*, earlier.place AS place_before
FROM ranked r
LEFT JOIN ranked earlier ON earlier.prd_id = r.prd_id AND earlier.week_start = r.week_start - 7
WHERE r.place <= 10
