-- Each user's rows, cut at pauses of more than 30 minutes.
-- Uses: user_logs
WITH pauses AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS pause
    FROM user_logs
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY timestamp) AS visit_no
    FROM pauses
)
SELECT user_id, visit_no, min(timestamp) AS started_at, max(timestamp) AS ended_at,
       count(*) AS log_rows, count(*) FILTER (participated = 1) AS participations
FROM numbered
GROUP BY user_id, visit_no
