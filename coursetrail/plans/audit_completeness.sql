-- The log rows of each valid request that arrived after its end.
-- Uses: validate_requests, audited_logs
SELECT request_id, count(id) AS log_rows, count(*) FILTER (received_at >= end_utc) AS late_rows,
       greatest(max(received_at), end_utc) AS complete_at
FROM validate_requests
LEFT JOIN audited_logs USING (request_id)
WHERE status = 'valid'
GROUP BY request_id, end_utc
