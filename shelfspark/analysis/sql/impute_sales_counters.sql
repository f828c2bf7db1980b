-- uses: weekly_sales_deltas
SELECT prd_id, url, option_name, week_start, counter::DOUBLE AS counter, 'observed' AS origin
FROM weekly_sales_deltas
UNION ALL
SELECT prd_id, url, option_name, week_start - 7 * weeks_back::INT, counter - units::DOUBLE * weeks_back / gap_weeks,
       if(is_reset, 'reset_gap', 'interpolated')
FROM (SELECT *, unnest(range(1, gap_weeks)) AS weeks_back FROM weekly_sales_deltas)
