-- The name of each case file, and how much it holds.
-- Uses: folder_owners, activity_log, submission_forensics, summary_lines
WITH held AS (
    SELECT request_id, 'activity' AS kind,
           [username, ip, country, region, city, isp, user_agent, http_method, session_id, url,
            controller, action, context_type, discussion_topic, conversation_subject, assignment,
            quiz, course_sis_id, course_name] AS texts,
           [timestamp_est::VARCHAR, http_status::VARCHAR, context_id::VARCHAR] AS typed
    FROM activity_log
    UNION ALL
    SELECT request_id, 'submissions',
           [username, course_sis_id, course_name, assignment, workflow_state, submission_type,
            ip_at_submit, country, region, city, isp, url_at_submit, http_method, controller,
            action, user_agent],
           [timestamp_est::VARCHAR, attempt::VARCHAR, score::VARCHAR, graded_at::VARCHAR,
            http_status::VARCHAR, log_time::VARCHAR, match_tier::VARCHAR]
    FROM submission_forensics
    UNION ALL
    SELECT request_id, 'summary', [text], [] FROM summary_lines
), due AS (
    SELECT folder, unnest(['activity', 'submissions', 'summary']) AS kind, request_id
    FROM folder_owners
)
SELECT folder, kind, request_id,
       regexp_extract(folder, '([^/]+)/*\z', 1) || '-' || kind
           || if(kind = 'summary', '.docx', '.xlsx') AS file_name,
       count(texts) AS row_count,
       coalesce(sum(len([v FOR v IN texts || typed IF v <> ''])), 0)::BIGINT AS filled_values,
       coalesce(sum(list_sum([length(v) FOR v IN texts])), 0)::BIGINT AS characters
FROM due LEFT JOIN held USING (request_id, kind)
GROUP BY folder, kind, request_id
