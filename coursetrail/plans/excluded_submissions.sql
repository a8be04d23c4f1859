-- Why a submission in scope is not in the forensics extract.
-- Uses: audited_submissions
WITH facts AS (
    SELECT s.*, a.id AS known_assignment, a.context_type, c.id AS known_course,
           (SELECT max(CASE WHEN e.type IS DISTINCT FROM 'StudentEnrollment' THEN 1
                            WHEN e.workflow_state IS DISTINCT FROM 'active' THEN 2
                            ELSE 3 END)
            FROM enrollments e WHERE e.user_id = s.user_id AND e.course_id = c.id) AS standing
    FROM audited_submissions s
    LEFT JOIN assignments a ON a.id = s.assignment_id
    LEFT JOIN courses c ON c.id = a.context_id
)
SELECT request_id, submission_id, user_id, submitted_at,
       CASE WHEN coalesce(workflow_state, '') NOT IN ('submitted', 'graded') THEN 'state'
            WHEN submission_type IS NULL THEN 'no_type'
            WHEN known_assignment IS NULL THEN 'no_assignment'
            WHEN context_type IS DISTINCT FROM 'Course' THEN 'not_course'
            WHEN known_course IS NULL THEN 'no_course'
            WHEN standing IS NULL THEN 'not_enrolled'
            WHEN standing = 1 THEN 'not_student'
            WHEN standing = 2 THEN 'not_active' END AS reason
FROM facts
WHERE reason IS NOT NULL
