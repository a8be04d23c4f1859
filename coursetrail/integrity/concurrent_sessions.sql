-- Every session compared with every other of its user.
-- Uses: user_logs
WITH sessions AS (
    SELECT user_id, session_id, first(remote_ip ORDER BY timestamp, id) AS ip,
           min(timestamp) AS started_at, max(timestamp) AS ended_at
    FROM user_logs
    WHERE session_id <> '' AND remote_ip <> ''
    GROUP BY user_id, session_id
)
SELECT a.*, count(*) AS rivals,
       max(epoch_us(least(a.ended_at, b.ended_at)) - epoch_us(greatest(a.started_at, b.started_at)))
           AS longest_overlap_us
FROM sessions a
JOIN sessions b
  ON b.user_id = a.user_id AND b.ip <> a.ip
 AND b.started_at <= a.ended_at AND a.started_at <= b.ended_at
GROUP BY ALL
