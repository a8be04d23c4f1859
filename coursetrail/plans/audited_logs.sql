-- The distinct labelled log rows that each valid request covers.
-- Uses: select_logins, label_activity
SELECT DISTINCT request_id, username, w.*
FROM select_logins
JOIN label_activity w USING (user_id)
WHERE w.timestamp >= start_utc AND w.timestamp < end_utc
