-- The status of each request, and the range and folder of the valid ones.
-- Uses: typed_bounds
SELECT r.request_id,
       CASE WHEN r.username IS NULL OR r.username = '' THEN 'bad_username'
            WHEN s.wall IS NULL THEN 'bad_start'
            WHEN e.wall IS NULL THEN 'bad_end'
            WHEN e.wall > s.wall THEN 'valid'
            ELSE 'bad_range' END AS status,
       CASE WHEN status = 'valid' THEN s.utc END AS start_utc,
       CASE WHEN status = 'valid' THEN e.utc END AS end_utc,
       CASE WHEN status = 'valid' THEN coalesce(nullif(r.output_name, ''), r.username) END AS folder
FROM audit_requests r
JOIN typed_bounds s ON s.request_id = r.request_id AND s.side = 'start'
JOIN typed_bounds e ON e.request_id = r.request_id AND e.side = 'end'
