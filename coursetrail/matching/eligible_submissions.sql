-- The submissions that were really handed in.
SELECT id AS submission_id, * EXCLUDE (id)
FROM submissions
WHERE workflow_state IN ('submitted', 'graded')
  AND COLUMNS(['submission_type', 'user_id', 'assignment_id', 'submitted_at']) IS NOT NULL
