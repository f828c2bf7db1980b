-- uses: identified_reviews
WITH checked (table_name, prd_id, row_key, usable) AS (
    SELECT 'products', prd_id, to_json(name), if(price > 0, price::VARCHAR, NULL) FROM products
    UNION ALL
    SELECT 'product_options', prd_id, json_array(prd_id, option_name), if(option_price > 0, option_price::VARCHAR, NULL)
    FROM product_options
    UNION ALL
    SELECT 'price_history', prd_id, json_array(prd_id, price_date), if(lowest_price > 0, lowest_price::VARCHAR, NULL)
    FROM price_history
    UNION ALL
    SELECT 'sales_counters', prd_id, json_array(prd_id, crawling_date, url, option_name),
           if(sales_6months >= 0, sales_6months::VARCHAR, NULL)
    FROM sales_counters
    UNION ALL
    SELECT 'reviews', prd_id, to_json(review_key), if(review_rate BETWEEN 1 AND 5, review_rate::VARCHAR, NULL)
    FROM identified_reviews
), per_key AS (
    SELECT table_name, count(*) AS copies, count(DISTINCT usable) AS variants, count(*) - count(usable) AS unusable,
           count(*) FILTER (prd_id NOT IN (SELECT prd_id FROM products)) AS orphans
    FROM checked
    GROUP BY table_name, row_key
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS total_rows, coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows,
       count(*) FILTER (variants > 1) AS conflicting_keys, coalesce(sum(unusable), 0)::BIGINT AS missing_values,
       coalesce(sum(orphans), 0)::BIGINT AS orphan_rows
FROM (SELECT unnest(['products', 'product_options', 'price_history', 'sales_counters', 'reviews']) AS table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
