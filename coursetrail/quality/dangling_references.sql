-- The values of each foreign key against the keys of its target, both as whole lists.
WITH keys (reference, used, known) AS (
    VALUES
    ('web_logs.user_id', array(SELECT user_id FROM web_logs),
     array(SELECT user_id FROM pseudonyms)),
    ('web_logs.assignment_id', array(SELECT assignment_id FROM web_logs),
     array(SELECT id FROM assignments)),
    ('web_logs.quiz_id', array(SELECT quiz_id FROM web_logs),
     array(SELECT id FROM quizzes)),
    ('web_logs.conversation_id', array(SELECT conversation_id FROM web_logs),
     array(SELECT id FROM lms_conversations)),
    ('web_logs.discussion_id', array(SELECT discussion_id FROM web_logs),
     array(SELECT id FROM discussion_topics)),
    ('web_logs.course_id', array(SELECT course_id FROM web_logs),
     array(SELECT id FROM courses)),
    ('submissions.user_id', array(SELECT user_id FROM submissions),
     array(SELECT user_id FROM pseudonyms)),
    ('submissions.assignment_id', array(SELECT assignment_id FROM submissions),
     array(SELECT id FROM assignments)),
    ('enrollments.user_id', array(SELECT user_id FROM enrollments),
     array(SELECT user_id FROM pseudonyms)),
    ('enrollments.course_id', array(SELECT course_id FROM enrollments),
     array(SELECT id FROM courses)),
    ('assignments.context_id',
     array(SELECT context_id FROM assignments WHERE context_type = 'Course'),
     array(SELECT id FROM courses))
), dangling AS (
    SELECT reference, count(key) AS dangling_rows, count(DISTINCT key) AS dangling_keys
    FROM (SELECT reference, unnest(used) AS key FROM keys)
    ANTI JOIN (SELECT reference, unnest(known) AS key FROM keys) USING (reference, key)
    GROUP BY reference
)
SELECT reference, len(used) AS row_count, len(used) - list_count(used) AS null_rows,
       coalesce(dangling_rows, 0) AS dangling_rows, coalesce(dangling_keys, 0) AS dangling_keys
FROM keys
LEFT JOIN dangling USING (reference)
