-- Everyone whom each user can reach.
-- Uses: link_arcs
WITH RECURSIVE reach (user_id, node) AS (
    SELECT node, node FROM link_arcs
    UNION
    SELECT user_id, neighbour FROM reach JOIN link_arcs USING (node)
)
SELECT user_id, min(node) AS group_id, count(DISTINCT node) AS group_size,
       count(*) // 2 AS group_links
FROM reach
JOIN link_arcs USING (node)
GROUP BY user_id
