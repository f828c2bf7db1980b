-- The chart points of product pages, dated from their axis labels.
WITH charts AS (
    SELECT page_id, fetched_at, unnest(charts) AS chart, generate_subscripts(charts, 1) AS chart_no
    FROM shop_pages
    WHERE kind = 'product'
), labelled AS (
    SELECT *,
           try_cast(split(regexp_extract(chart.label_1, '^[0-9]{1,2}\.[0-9]{1,2}$'), '.') AS INT[2])::INT[] AS one,
           try_cast(split(regexp_extract(chart.label_2, '^[0-9]{1,2}\.[0-9]{1,2}$'), '.') AS INT[2])::INT[] AS two,
           try(make_date(year(fetched_at) - (one > [month(fetched_at), day(fetched_at)])::INT, one[1], one[2])) AS d1
    FROM charts
), points AS (
    SELECT *, if(chart.label_2 = '1', d1, try(make_date(year(d1) + (two < one)::INT, two[1], two[2]))) AS d2,
           unnest(chart.tooltips) AS tooltip, generate_subscripts(chart.tooltips, 1) - 1 AS point_no
    FROM labelled
)
SELECT page_id, chart_no::INT AS chart_no, point_no::INT AS point_no, chart.span AS span,
       d1 + (point_no * (d2 - d1) // 2)::INT AS price_date,
       try_cast(regexp_extract(replace(trim(tooltip, E' \t\r\n'), ',', ''), '^[0-9]{1,18}$') AS BIGINT) AS price
FROM points
WHERE price_date IS NOT NULL AND price IS NOT NULL
