-- The submissions, in any state, that each valid request covers.
-- Uses: select_logins
SELECT request_id, username, login_rows, s.id AS submission_id, s.* EXCLUDE (id)
FROM select_logins
JOIN submissions s USING (user_id)
WHERE submitted_at >= start_utc AND submitted_at < end_utc
