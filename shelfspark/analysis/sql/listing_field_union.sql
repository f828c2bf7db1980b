-- uses: page_answers, listing_entries
WITH objects AS (
    SELECT product_set, crawl_date, entry, count(*) OVER (PARTITION BY product_set) AS all_entries
    FROM page_answers JOIN listing_entries USING (resp_id)
    WHERE json_type(entry) = 'OBJECT'
), fields AS (
    SELECT product_set, crawl_date, all_entries, member.key AS field,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS kind
    FROM objects, json_each(entry) member
)
SELECT product_set, field, count(*) AS filled, all_entries - count(*) AS missing, min(crawl_date) AS first_day,
       max(crawl_date) AS last_day, string_agg(DISTINCT kind, ',' ORDER BY kind) AS json_types
FROM fields
WHERE kind <> 'null'
GROUP BY product_set, field, all_entries
