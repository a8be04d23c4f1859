-- Work that was not on time, with the outages and errors of the day before its deadline.
-- Uses: late_and_missing_work, outage_windows, distinct_logs
WITH losses AS (
    SELECT w.*, ended_at, greatest(started_at, due_at - INTERVAL 24 HOUR) AS lost_from,
           least(ended_at, due_at) AS lost_until
    FROM late_and_missing_work w
    JOIN outage_windows ON started_at < due_at AND ended_at > due_at - INTERVAL 24 HOUR
    WHERE status <> 'on_time'
), with_evidence AS (
    SELECT l.*, count(e.id) AS errors,
           count(e.id) FILTER (submits AND about = l.assignment_id) AS failed_submits
    FROM losses l
    LEFT JOIN (FROM distinct_logs WHERE http_status BETWEEN 500 AND 599) e
           ON e.user_id = l.user_id AND e.timestamp >= lost_from AND e.timestamp < lost_until
    GROUP BY ALL
)
SELECT user_id, assignment_id, course_id, due_at, submitted_at, status,
       sum(epoch_us(lost_until) - epoch_us(lost_from))::BIGINT AS lost_us,
       greatest(due_at, max(ended_at)) + to_microseconds(lost_us) AS new_due_at,
       coalesce(submitted_at <= new_due_at, false) AS covered,
       sum(errors)::BIGINT AS errors, sum(failed_submits)::BIGINT AS failed_submits
FROM with_evidence
GROUP BY user_id, assignment_id, course_id, due_at, submitted_at, status
