-- Pages served to users without an active enrollment.
-- Uses: user_logs
WITH served AS (
    SELECT user_id, course_id, name AS course_name, count(*) AS log_rows,
           count(*) FILTER (participated = 1) AS participations,
           min(timestamp) AS first_seen, max(timestamp) AS last_seen
    FROM user_logs
    JOIN courses c ON c.id = course_id
    WHERE http_status BETWEEN 200 AND 399
    GROUP BY ALL
)
SELECT user_id, course_id, course_name,
       EXISTS (FROM enrollments e WHERE e.user_id = s.user_id AND e.course_id = s.course_id)
           AS ever_enrolled,
       log_rows, participations, first_seen, last_seen
FROM served s
ANTI JOIN (FROM enrollments WHERE workflow_state = 'active') USING (user_id, course_id)
