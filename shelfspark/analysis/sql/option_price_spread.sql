-- Each product's cheapest and dearest priced option.
SELECT prd_id, count(*) AS options,
       first(option_name ORDER BY lowest, option_name) AS cheapest_option, min(lowest) AS min_price,
       first(option_name ORDER BY lowest DESC, option_name) AS dearest_option, max(lowest) AS max_price,
       if(price > 0, min_price - price, NULL) AS markup
FROM (SELECT prd_id, option_name, min(option_price) AS lowest FROM product_options WHERE option_price > 0 GROUP BY ALL)
JOIN products USING (prd_id)
GROUP BY prd_id, price
