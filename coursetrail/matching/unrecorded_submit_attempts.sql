-- Submit requests without a submission within 20 minutes.
-- Uses: eligible_submissions, distinct_logs
SELECT w.id AS log_id, w.user_id, w.about AS assignment_id, w.timestamp AS log_time,
       w.http_status, w.remote_ip,
       min(s.submitted_at) FILTER (s.submitted_at > w.timestamp) AS next_submitted_at
FROM distinct_logs w
LEFT JOIN eligible_submissions s ON s.user_id = w.user_id AND s.assignment_id = w.about
WHERE w.submits AND w.user_id IS NOT NULL AND w.timestamp IS NOT NULL AND w.about IS NOT NULL
GROUP BY w.id, w.user_id, w.about, w.timestamp, w.http_status, w.remote_ip
HAVING count(*) FILTER (abs(epoch_us(s.submitted_at) - epoch_us(w.timestamp)) <= 1200000000) = 0
