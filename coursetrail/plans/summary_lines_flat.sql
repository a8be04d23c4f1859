-- Each report as one list in time order.
-- Uses: report_entries, report_titles
WITH bodies AS (
    SELECT request_id,
           flatten(list(lines ORDER BY timestamp_est, assignment, submission_type, ip_at_submit))
               AS body
    FROM report_entries
    GROUP BY request_id
), reports AS (
    SELECT request_id, list_concat([title, ['label', 'Assignments Submitted:']], body) AS lines
    FROM report_titles
    LEFT JOIN bodies USING (request_id)
)
SELECT request_id, generate_subscripts(lines, 1) AS line_no,
       unnest(lines)[1] AS style, unnest(lines)[2] AS text
FROM reports
