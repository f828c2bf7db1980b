-- uses: page_answers, listing_entries
SELECT product_set, strftime(crawl_date, 'Y%G') AS year_label, strftime(crawl_date, 'W%V') AS week_label,
       count(*) AS entries, count(DISTINCT crawl_date) AS days, count(DISTINCT ctg_id) AS categories
FROM page_answers JOIN listing_entries USING (resp_id)
GROUP BY ALL
