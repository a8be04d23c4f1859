-- What was opened between the start of each quiz and its submission.
-- Uses: eligible_submissions, user_logs
WITH attempts AS (
    SELECT s.submission_id, s.user_id, s.submitted_at,
           w.id AS start_log_id, w.timestamp AS started_at, w.session_id
    FROM eligible_submissions s
    JOIN user_logs w ON w.user_id = s.user_id AND w.about = s.assignment_id
    WHERE s.submission_type = 'online_quiz'
      AND w.web_application_controller = 'quizzes' AND w.web_application_action = 'take'
      AND w.timestamp BETWEEN s.submitted_at - INTERVAL 4 HOUR AND s.submitted_at
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY w.timestamp DESC, w.id DESC) = 1
), material AS (
    FROM user_logs
    WHERE web_application_controller IN ('pages', 'files', 'discussion_topics', 'conversations')
)
SELECT submission_id, start_log_id, started_at, count(m.id) AS side_rows,
       count(*) FILTER (m.session_id <> a.session_id) AS other_session_rows
FROM attempts a
LEFT JOIN material m
       ON m.user_id = a.user_id AND m.timestamp > started_at AND m.timestamp < submitted_at
GROUP BY ALL
