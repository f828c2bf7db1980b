-- Each series' last counter of a week, compared with that of its nearest earlier week.
WITH weeks AS (
    SELECT prd_id, url, option_name, date_trunc('week', crawling_date)::DATE AS week_start,
           first(sales_6months ORDER BY crawling_date DESC, sales_6months DESC) AS counter
    FROM sales_counters
    WHERE sales_6months IS NOT NULL
    GROUP BY ALL
)
SELECT *, ((week_start - lag(week_start) OVER series) // 7)::INT AS gap_weeks,
       if(counter >= lag(counter) OVER series, counter - lag(counter) OVER series, NULL) AS units,
       coalesce(counter < lag(counter) OVER series, false) AS is_reset
FROM weeks
WINDOW series AS (PARTITION BY prd_id, url, option_name ORDER BY week_start)
