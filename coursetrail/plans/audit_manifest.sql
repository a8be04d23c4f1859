-- What becomes of each request, without the path of its folder.
-- Uses: validate_requests, folder_owners, activity_log, submission_forensics, summary_lines
WITH written AS (
    SELECT request_id,
           (SELECT count(*) FROM activity_log t WHERE t.request_id = o.request_id) AS activity_rows,
           (SELECT count(*) FROM submission_forensics t WHERE t.request_id = o.request_id)
               AS submission_rows,
           (SELECT count(*) FROM summary_lines t WHERE t.request_id = o.request_id) AS summary_rows
    FROM folder_owners o
)
SELECT request_id,
       CASE WHEN summary_rows > 0 THEN 'written'
            WHEN status = 'valid' THEN 'overwritten'
            ELSE status END AS status,
       folder, activity_rows, submission_rows, summary_rows
FROM validate_requests
LEFT JOIN written USING (request_id)
