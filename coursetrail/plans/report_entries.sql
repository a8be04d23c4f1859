-- The list of lines that each submission gives in a report.
-- Uses: submission_forensics
SELECT request_id, coalesce(course_name, '(Unknown Course)') AS course,
       timestamp_est, assignment, submission_type, ip_at_submit,
       ['item', coalesce(assignment, '')] AS item,
       ['detail', strftime(timestamp_est, 'Submitted: %m/%d/%Y at %I:%M %p')] AS submitted,
       concat_ws(', ', nullif(city, ''), nullif(region, ''), nullif(country, '')) AS place,
       CASE WHEN lower(submission_type) IN ('external_tool', 'basic_lti_launch') THEN [
                item,
                ['notice',
                 'Third-party tool: activity is not logged; the time shows grade arrival.'],
                submitted]
            ELSE [
                item,
                submitted,
                ['detail', concat('IP Address: ', ip_at_submit)],
                ['detail', concat('IP Address Location: ', place)]]
       END AS lines
FROM submission_forensics
