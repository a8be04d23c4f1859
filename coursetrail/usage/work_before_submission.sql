-- The requests in the course during the 24 hours before each submission.
-- Uses: user_logs, eligible_submissions
SELECT s.submission_id, a.context_id AS course_id, count(w.id) AS log_rows,
       count(*) FILTER (w.web_application_controller IN ('pages', 'files')) AS reading_rows,
       min(w.timestamp) AS first_time, max(w.timestamp) AS last_time
FROM eligible_submissions s
JOIN assignments a ON a.id = s.assignment_id
LEFT JOIN user_logs w
       ON w.user_id = s.user_id AND w.course_id = a.context_id
      AND w.timestamp >= s.submitted_at - INTERVAL 24 HOUR AND w.timestamp < s.submitted_at
WHERE a.context_type = 'Course' AND a.context_id IS NOT NULL
GROUP BY s.submission_id, a.context_id
