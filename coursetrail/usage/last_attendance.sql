-- The last signs of life of each active student.
-- Uses: user_logs, eligible_submissions
WITH students AS (
    SELECT DISTINCT user_id, course_id
    FROM enrollments
    WHERE type = 'StudentEnrollment' AND workflow_state = 'active'
      AND user_id IS NOT NULL AND course_id IS NOT NULL
), seen AS (
    SELECT user_id, course_id, participated, wall::DATE AS day,
           day - lag(day) OVER (PARTITION BY user_id, course_id ORDER BY day) AS step
    FROM user_logs
), handed_in AS (
    SELECT user_id, context_id AS course_id,
           max(timezone('America/New_York', timezone('UTC', submitted_at)))::DATE AS day
    FROM eligible_submissions
    JOIN assignments ON id = assignment_id AND context_type = 'Course'
    GROUP BY ALL
)
SELECT user_id, course_id, count(DISTINCT seen.day) AS active_days, max(seen.day) AS last_seen,
       max(seen.day) FILTER (participated = 1) AS last_participated,
       max(handed_in.day) AS last_submitted, (max(nullif(step, 0)) - 1)::INT AS longest_absence
FROM students
LEFT JOIN seen USING (user_id, course_id)
LEFT JOIN handed_in USING (user_id, course_id)
GROUP BY user_id, course_id
