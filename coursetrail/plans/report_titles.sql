-- The title line of each valid request.
-- Uses: validate_requests, typed_bounds
SELECT request_id,
       ['title', format('{} logs summary report ({} to {})',
                        username, min(wall)::DATE, max(wall)::DATE)] AS title
FROM validate_requests
JOIN audit_requests USING (request_id)
JOIN typed_bounds USING (request_id)
WHERE status = 'valid'
GROUP BY request_id, username
