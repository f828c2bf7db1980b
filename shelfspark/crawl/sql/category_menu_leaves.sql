-- uses: category_tree_paths
SELECT regexp_replace(label, '[0-9]', '', 'g') AS name, url, node_id, level, count(*) OVER (PARTITION BY name) AS leaves
FROM menu_nodes node JOIN category_tree_paths USING (node_id)
WHERE level <= 3 AND label IS NOT NULL AND NOT EXISTS (FROM menu_nodes child WHERE child.parent_id = node.node_id)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY visit_no DESC, node_id DESC) = 1
