-- The shortest of all walks of up to three links from each audited login.
-- Uses: link_arcs, select_logins
WITH RECURSIVE walks (request_id, user_id, hops, via_user_id) AS (
    SELECT request_id, user_id, 0, NULL::BIGINT FROM select_logins
    UNION
    SELECT request_id, neighbour, hops + 1, node
    FROM walks
    JOIN link_arcs ON node = user_id
    WHERE hops < 3
)
SELECT * FROM walks
QUALIFY row_number() OVER (PARTITION BY request_id, user_id ORDER BY hops, via_user_id) = 1
