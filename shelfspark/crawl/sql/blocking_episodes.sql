-- uses: page_answers
WITH tries AS (
    -- A pattern is enough to know the shop's block page, once comments and scripts are out of the way.
    SELECT DISTINCT * EXCLUDE (body, markup),
           status IS NOT NULL AND regexp_matches(body, '^\s*<')
               AND regexp_matches(markup, '<(?i:div\s[^>]*class)=["'']?([^"''>]*\s)?halt-(title|note)[\s"''>]')
               AND NOT regexp_matches(
                   markup, '<(?i:title)>\s*(504 Gateway Timeout|ERROR: The requested URL could not be retrieved)\s*<'
               ) AS is_blocked
    FROM (
        SELECT *, regexp_replace(body, '<!--.*?-->|<script.*?</script>', '', 'gis') AS markup FROM listing_responses
    )
), openings AS (
    SELECT *, started_at - lag(started_at) OVER (PARTITION BY product_set ORDER BY started_at) AS pause
    FROM tries
    WHERE is_blocked
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 300 SECONDS) OVER (PARTITION BY product_set ORDER BY started_at) AS no
    FROM openings
), episodes AS (
    SELECT product_set, min(started_at) AS episode_start, max(started_at) AS episode_end, count(*) AS blocked,
           count(DISTINCT ctg_id) AS categories
    FROM numbered
    GROUP BY product_set, no
), lost AS (
    SELECT product_set, min(started_at) AS first_try, max(started_at) AS last_try
    FROM tries ANTI JOIN page_answers USING (ctg_id, product_set, crawl_date, page_no)
    GROUP BY ctg_id, product_set, crawl_date, page_no
)
SELECT *,
       (SELECT count(*) FROM tries
        WHERE product_set = episodes.product_set AND started_at BETWEEN episode_start AND episode_end) AS responses,
       (SELECT count(*) FROM lost
        WHERE product_set = episodes.product_set AND first_try <= episode_end AND last_try >= episode_start)
           AS pages_lost
FROM episodes
