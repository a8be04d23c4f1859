-- The three routes before each submit request.
-- Uses: user_logs
WITH routes AS (
    SELECT *, concat(coalesce(web_application_controller, '?'), '#',
                     coalesce(web_application_action, '?')) AS route
    FROM user_logs
    WHERE session_id <> ''
), paths AS (
    SELECT *, lag(route, 3, '(start)') OVER along AS step_1,
              lag(route, 2, '(start)') OVER along AS step_2,
              lag(route, 1, '(start)') OVER along AS step_3
    FROM routes
    WINDOW along AS (PARTITION BY user_id, session_id ORDER BY timestamp, id)
)
SELECT step_1, step_2, step_3, route AS submit_route, count(*) AS submits,
       count(DISTINCT user_id) AS users, count(*) FILTER (http_status >= 400) AS failures
FROM paths
WHERE paths.submits
GROUP BY step_1, step_2, step_3, route
