-- The menu walked down from its roots; nodes that the walk does not reach are not rooted.
WITH RECURSIVE named AS (
    SELECT *, regexp_replace(coalesce(label, ''), '[0-9]', '', 'g') AS name FROM menu_nodes
), walk AS (
    SELECT node_id, [node_id] AS chain, name AS path FROM named WHERE parent_id IS NULL
    UNION ALL
    SELECT named.node_id, list_append(chain, named.node_id), path || '>' || name
    FROM walk JOIN named ON named.parent_id = walk.node_id
), above_leaves AS (
    SELECT unnest(chain) AS node_id FROM walk ANTI JOIN menu_nodes child ON child.parent_id = walk.node_id
)
SELECT node_id, chain IS NOT NULL AS is_rooted, chain[1] AS root_id, len(chain)::INT AS level, path, leaves
FROM menu_nodes
LEFT JOIN walk USING (node_id)
LEFT JOIN (SELECT node_id, count(*) AS leaves FROM above_leaves GROUP BY node_id) USING (node_id)
