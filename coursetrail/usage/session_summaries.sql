-- One row per user and session.
-- Uses: user_logs
SELECT user_id, session_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       count(*) AS log_rows,
       count(DISTINCT remote_ip) FILTER (remote_ip <> '') AS addresses,
       count(DISTINCT user_agent) FILTER (user_agent <> '') AS agents,
       first(url ORDER BY timestamp, id) AS entry_url,
       last(url ORDER BY timestamp, id) AS exit_url,
       count(*) OVER (PARTITION BY session_id) AS session_users
FROM user_logs
WHERE session_id <> ''
GROUP BY user_id, session_id
