-- The other accounts at the address of each audited submission.
-- Uses: audited_submissions, best_match
WITH pairs AS (
    SELECT s.request_id, s.submission_id, m.remote_ip AS ip, w.user_id AS other,
           abs(epoch_us(w.timestamp) - epoch_us(s.submitted_at)) AS apart
    FROM audited_submissions s
    JOIN best_match m USING (submission_id)
    LEFT JOIN web_logs w
           ON w.remote_ip = m.remote_ip AND w.user_id <> s.user_id
          AND abs(epoch_us(w.timestamp) - epoch_us(s.submitted_at)) <= 1200000000
    WHERE m.remote_ip <> ''
)
SELECT request_id, submission_id, ip, count(DISTINCT other) AS other_users,
       first(other ORDER BY apart, other) AS nearest_user_id, min(apart) AS nearest_us
FROM pairs
GROUP BY request_id, submission_id, ip
