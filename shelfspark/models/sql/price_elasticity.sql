-- uses: day_prices, categorised_products
WITH sales AS (
    SELECT prd_id, url, option_name, crawling_date, max(sales_3days) AS sold FROM sales_counters GROUP BY ALL
), centred AS (
    SELECT s.prd_id, url, option_name, ln(price) - avg(ln(price)) OVER one_series AS x,
           ln(sold) - avg(ln(sold)) OVER one_series AS y
    FROM sales s
    ASOF JOIN day_prices d ON d.prd_id = s.prd_id AND crawling_date >= price_date
    WHERE sold > 0 AND crawling_date - price_date <= 6
    WINDOW one_series AS (PARTITION BY s.prd_id, url, option_name)
    QUALIFY count(DISTINCT price) OVER one_series >= 2
)
SELECT ctg_1, count(DISTINCT (prd_id, centred.url, option_name)) AS series, count(*) AS observations,
       sum(x * y) / sum(x * x) AS elasticity
FROM centred JOIN categorised_products USING (prd_id)
GROUP BY ctg_1
