-- Each well-matched submission against its user's whole history.
-- Uses: eligible_submissions, winners, user_logs, resolve_geo
WITH history AS (
    SELECT w.*, country FROM user_logs w LEFT JOIN resolve_geo ON ip = remote_ip
)
SELECT s.submission_id, s.user_id, m.remote_ip AS ip, g.country, count(h.id) AS history_rows,
       if(m.remote_ip <> '', count(*) FILTER (h.remote_ip = m.remote_ip) = 0, NULL) AS new_address,
       if(m.user_agent <> '', count(*) FILTER (h.user_agent = m.user_agent) = 0, NULL) AS new_agent,
       if(g.country <> '', count(*) FILTER (h.country = g.country) = 0, NULL) AS new_country
FROM eligible_submissions s
JOIN winners m USING (submission_id)
LEFT JOIN resolve_geo g ON g.ip = m.remote_ip
LEFT JOIN history h ON h.user_id = s.user_id AND h.timestamp < s.submitted_at - INTERVAL 24 HOUR
WHERE m.tier < 3
GROUP BY s.submission_id, s.user_id, m.remote_ip, m.user_agent, g.country
