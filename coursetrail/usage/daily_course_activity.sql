-- Activity per course and local day.
-- Uses: user_logs
WITH days AS (
    SELECT course_id, wall::DATE AS local_date, count(*) AS log_rows,
           count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (participated = 1) AS participants
    FROM user_logs
    WHERE course_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (SELECT count(DISTINCT user_id) FROM user_logs w
           WHERE w.course_id = d.course_id
             AND w.wall::DATE BETWEEN d.local_date - 6 AND d.local_date) AS users_7_days
FROM days d
