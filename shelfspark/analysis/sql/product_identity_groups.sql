-- The products that each product can reach over shared names and addresses, itself included.
WITH RECURSIVE links AS (
    SELECT a.prd_id, b.prd_id AS other FROM products a JOIN products b USING (name) WHERE trim(name, E' \t\r\n') <> ''
    UNION
    SELECT a.prd_id, b.prd_id FROM products a JOIN products b USING (url) WHERE trim(url, E' \t\r\n') <> ''
), reach AS (
    SELECT prd_id, prd_id AS other FROM products
    UNION
    SELECT reach.prd_id, links.other FROM reach JOIN links ON links.prd_id = reach.other
)
SELECT reach.prd_id, min(other) AS group_id, count(*) AS group_size,
       first(other ORDER BY crawling_date DESC, other DESC) AS current_id
FROM reach JOIN products ON products.prd_id = other
GROUP BY reach.prd_id
