-- The log with the titles that its ids point to.
SELECT w.*,
       (SELECT title FROM discussion_topics t WHERE t.id = w.discussion_id) AS discussion_topic,
       (SELECT subject FROM lms_conversations t WHERE t.id = w.conversation_id)
           AS conversation_subject,
       (SELECT title FROM assignments t WHERE t.id = w.assignment_id) AS assignment,
       (SELECT title FROM quizzes t WHERE t.id = w.quiz_id) AS quiz,
       (SELECT sis_source_id FROM courses t WHERE t.id = w.course_id) AS course_sis_id,
       (SELECT name FROM courses t WHERE t.id = w.course_id) AS course_name
FROM web_logs w
