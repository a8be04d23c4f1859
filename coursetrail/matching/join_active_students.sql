-- Each eligible submission once per active student enrollment in its course.
-- Uses: eligible_submissions
WITH students AS (
    SELECT user_id, course_id FROM enrollments
    WHERE (type, workflow_state) = ('StudentEnrollment', 'active')
), work AS (
    SELECT a.id AS assignment_id, title AS assignment, c.id AS course_id,
           sis_source_id AS course_sis_id, name AS course_name
    FROM assignments a, courses c
    WHERE (context_type, context_id) = ('Course', c.id)
)
SELECT submission_id, user_id, assignment, course_id, course_sis_id, course_name
FROM eligible_submissions
JOIN work USING (assignment_id)
JOIN students USING (user_id, course_id)
