-- The launches before each grade from a third-party tool.
-- Uses: eligible_submissions, distinct_logs
SELECT s.submission_id, count(w.id) OVER (PARTITION BY s.submission_id) AS launches,
       w.id AS log_id, w.timestamp AS launched_at, w.remote_ip,
       epoch_us(s.submitted_at) - epoch_us(w.timestamp) AS delay_us
FROM eligible_submissions s
LEFT JOIN (FROM distinct_logs WHERE web_application_controller = 'external_tools') w
       ON w.user_id = s.user_id AND w.about = s.assignment_id AND w.timestamp <= s.submitted_at
WHERE lower(s.submission_type) IN ('external_tool', 'basic_lti_launch')
QUALIFY row_number() OVER (PARTITION BY s.submission_id ORDER BY w.timestamp DESC, w.id DESC) = 1
