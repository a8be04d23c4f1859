-- The request whose outputs each folder holds.
-- Uses: validate_requests
SELECT folder, max(request_id) AS request_id
FROM validate_requests
WHERE status = 'valid'
GROUP BY folder
