-- The content that each audit request's login opened.
-- Uses: audited_logs
WITH touches AS (
    SELECT w.*, 'assignment' AS kind, assignment_id AS item_id, title
    FROM audited_logs w LEFT JOIN assignments t ON t.id = assignment_id
    UNION ALL
    SELECT w.*, 'quiz', quiz_id, title
    FROM audited_logs w LEFT JOIN quizzes t ON t.id = quiz_id
    UNION ALL
    SELECT w.*, 'discussion', discussion_id, title
    FROM audited_logs w LEFT JOIN discussion_topics t ON t.id = discussion_id
    UNION ALL
    SELECT w.*, 'conversation', conversation_id, subject
    FROM audited_logs w LEFT JOIN lms_conversations t ON t.id = conversation_id
)
SELECT request_id, kind, item_id, title, count(*) AS log_rows,
       count(*) FILTER (participated = 1) AS participations,
       timezone('America/New_York', timezone('UTC', min(timestamp))) AS first_time,
       timezone('America/New_York', timezone('UTC', max(timestamp))) AS last_time
FROM touches
WHERE item_id IS NOT NULL
GROUP BY request_id, kind, item_id, title
