-- Failed submit requests, by the outage that they fell in.
-- Uses: outage_windows, distinct_logs, eligible_submissions
WITH failures AS (
    SELECT w.id, w.user_id, w.about AS assignment_id, w.timestamp,
           min(submitted_at) FILTER (submitted_at >= w.timestamp) AS next_at,
           count(*) FILTER (abs(epoch_us(submitted_at) - epoch_us(w.timestamp)) <= 1200000000) AS near
    FROM distinct_logs w
    LEFT JOIN eligible_submissions s ON s.user_id = w.user_id AND s.assignment_id = w.about
    WHERE submits AND http_status BETWEEN 500 AND 599 AND w.user_id IS NOT NULL AND about IS NOT NULL
    GROUP BY w.id, w.user_id, w.about, w.timestamp
)
SELECT started_at AS outage_started_at, user_id, assignment_id, count(*) AS attempts,
       min(timestamp) AS first_attempt_at, min(next_at) AS next_submitted_at,
       min(near) > 0 AS recorded
FROM outage_windows JOIN failures ON timestamp >= started_at AND timestamp < ended_at
GROUP BY ALL
