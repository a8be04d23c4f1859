-- Each listed submission once per way of reading URLs, with its winner and its number of repeats.
-- Uses: audited_submissions, eligible_submissions, ranked_candidates, resolve_geo
WITH listed AS (
    SELECT s.*, a.title, c.sis_source_id, c.name, unnest([false, true]) AS strict_url,
           login_rows * login_rows * (
               SELECT count(*) FROM enrollments e
               WHERE (e.user_id, e.course_id) = (s.user_id, c.id)
                 AND e.type = 'StudentEnrollment' AND e.workflow_state = 'active') AS repeats
    FROM audited_submissions s, assignments a, courses c
    WHERE a.id = s.assignment_id AND a.context_type = 'Course' AND c.id = a.context_id
      AND s.submission_id IN (SELECT submission_id FROM eligible_submissions)
)
SELECT s.strict_url, s.repeats, s.submitted_at AS utc, s.request_id, s.submission_id,
       timezone('America/New_York', timezone('UTC', s.submitted_at)) AS timestamp_est,
       s.username, s.sis_source_id AS course_sis_id, s.name AS course_name, s.title AS assignment,
       s.attempt, s.workflow_state, s.submission_type, s.score,
       timezone('America/New_York', timezone('UTC', s.graded_at)) AS graded_at,
       w.remote_ip AS ip_at_submit, g.country, g.region, g.city, g.isp, w.url AS url_at_submit,
       w.http_method, w.http_status,
       w.web_application_controller AS controller, w.web_application_action AS action, w.user_agent,
       timezone('America/New_York', timezone('UTC', w.timestamp)) AS log_time,
       coalesce(w.tier, 3) AS match_tier
FROM listed s
LEFT JOIN (FROM ranked_candidates WHERE place = 1) w USING (submission_id, strict_url)
LEFT JOIN resolve_geo g ON g.ip = w.remote_ip
WHERE s.repeats > 0
