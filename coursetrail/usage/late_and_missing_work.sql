-- Each active student's first submission, and last try in time, for each deadline.
-- Uses: eligible_submissions, distinct_logs
WITH roster AS (
    SELECT DISTINCT e.user_id, d.assignment_id, e.course_id, due_at
    FROM assignment_deadlines d
    JOIN assignments a ON a.id = d.assignment_id AND a.context_type = 'Course'
    JOIN courses c ON c.id = a.context_id
    JOIN enrollments e ON e.course_id = c.id
    WHERE due_at IS NOT NULL AND e.user_id IS NOT NULL
      AND e.type = 'StudentEnrollment' AND e.workflow_state = 'active'
), judged AS (
    SELECT roster.*, submission_id, submitted_at,
           CASE WHEN submission_id IS NULL THEN 'missing'
                WHEN submitted_at <= due_at THEN 'on_time'
                WHEN lower(submission_type) IN ('external_tool', 'basic_lti_launch') THEN 'unknown'
                ELSE 'late' END AS status
    FROM roster LEFT JOIN eligible_submissions USING (user_id, assignment_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, assignment_id ORDER BY submitted_at, submission_id) = 1
)
SELECT j.*, if(status = 'late', epoch_us(submitted_at) - epoch_us(due_at), NULL) AS late_us,
       w.id AS tried_log_id, w.timestamp AS tried_at, w.http_status AS tried_status
FROM judged j
LEFT JOIN (FROM distinct_logs WHERE submits) w
       ON w.user_id = j.user_id AND w.about = j.assignment_id
      AND w.timestamp <= if(status = 'on_time', NULL, due_at)
QUALIFY row_number() OVER (
    PARTITION BY j.user_id, j.assignment_id ORDER BY w.timestamp DESC, w.id DESC) = 1
