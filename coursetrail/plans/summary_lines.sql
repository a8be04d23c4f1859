-- Each report, built as one list of lines by course and then numbered.
-- Uses: report_entries, report_titles
WITH sections AS (
    SELECT request_id, course, min(timestamp_est) AS first_time,
           [['blank', ''],
            ['heading', 'Course Name: ' || course],
            ['label', 'Assignments Submitted:']]
           || flatten(list(lines ORDER BY timestamp_est, assignment, submission_type, ip_at_submit))
               AS lines
    FROM report_entries
    GROUP BY request_id, course
), bodies AS (
    SELECT request_id, flatten(list(lines ORDER BY lower(course), first_time, course)) AS body
    FROM sections
    GROUP BY request_id
), reports AS (
    SELECT request_id, list_concat([title], body) AS lines
    FROM report_titles
    LEFT JOIN bodies USING (request_id)
)
SELECT request_id, generate_subscripts(lines, 1) AS line_no,
       unnest(lines)[1] AS style, unnest(lines)[2] AS text
FROM reports
