-- The courses of each report, in order.
-- Uses: report_entries
SELECT request_id, course AS course_name, count(*) AS submissions, min(timestamp_est) AS first_time,
       coalesce(sum(3 + sum(len(lines))) OVER earlier, 0)::BIGINT AS course_offset
FROM report_entries
GROUP BY request_id, course
WINDOW earlier AS (PARTITION BY request_id ORDER BY lower(course), min(timestamp_est), course
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
