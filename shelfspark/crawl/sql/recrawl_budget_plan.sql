-- uses: good_responses, listing_rank_changes
WITH totals AS (
    SELECT ctg_id, product_set, first(total ORDER BY started_at DESC, resp_id DESC) AS total
    FROM good_responses
    GROUP BY ALL
), rates AS (
    SELECT ctg_id, product_set, (count(*) FILTER (movement IN ('entered', 'left')) + 1) / (count(*) + 2) AS rate
    FROM listing_rank_changes
    GROUP BY ALL
), demands AS (
    SELECT ctg_id, product_set, least(coalesce(total, 80), 800) AS listed, greatest(ceil(listed / 80), 1)::INT AS pages,
           coalesce(rate, 0.5) AS change_rate, sqrt(listed * change_rate / pages) AS appetite
    FROM work_list LEFT JOIN totals USING (ctg_id, product_set) LEFT JOIN rates USING (ctg_id, product_set)
), multipliers AS (
    -- Spend the budget on the first items in order of merit; the lowest multiplier belongs to the right number of them.
    SELECT ((SELECT sum(pages) / 2 FROM demands) + sum(pages * change_rate) OVER by_merit)
               / sum(pages * appetite) OVER by_merit AS multiplier
    FROM demands
    WHERE listed > 0
    WINDOW by_merit AS (ORDER BY change_rate / appetite)
)
SELECT * EXCLUDE (appetite),
       greatest(appetite * (SELECT min(multiplier) FROM multipliers) - change_rate, 0) AS crawls_per_week
FROM demands
