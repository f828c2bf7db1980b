-- uses: category_menu_leaves
WITH addressed AS (
    SELECT node_id, name, regexp_extract(url, '/category/([0-9]+)\?catId=([0-9]+)$', ['p1', 'p2']) AS address
    FROM category_menu_leaves
), wanted AS (
    SELECT address.p2 AS ctg_param2, unnest(['model', 'checkout']) AS product_set,
           arg_min(address.p1, node_id) AS ctg_param1, arg_min(name, node_id) AS ctg_fullname, false AS is_done
    FROM addressed
    WHERE address.p2 <> ''
    GROUP BY address.p2
)
SELECT * FROM wanted ANTI JOIN work_list USING (ctg_param2, product_set)
