-- The users behind each valid request, and how many rows give them that login.
-- Uses: validate_requests
SELECT request_id, username, user_id, count(*) AS login_rows, start_utc, end_utc
FROM validate_requests
JOIN audit_requests USING (request_id)
JOIN pseudonyms ON unique_id = username
WHERE status = 'valid' AND user_id IS NOT NULL
GROUP BY ALL
