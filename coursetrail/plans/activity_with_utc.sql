-- The activity log, with the UTC time that tells its rows apart and orders them.
-- Uses: audited_logs, resolve_geo
SELECT DISTINCT w.timestamp AS utc, request_id,
       timezone('America/New_York', timezone('UTC', w.timestamp)) AS timestamp_est,
       username, remote_ip AS ip, country, region, city, isp,
       user_agent, http_method, http_status, session_id, url,
       COLUMNS('^web_application_(.*)') AS '\1',
       discussion_topic, conversation_subject, assignment, quiz, course_sis_id, course_name
FROM audited_logs w
LEFT JOIN resolve_geo g ON g.ip = w.remote_ip
