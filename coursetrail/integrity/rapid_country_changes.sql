-- Requests from another country than the one before, within an hour.
-- Uses: user_logs, resolve_geo
SELECT id AS log_id, user_id, timestamp AS log_time, country,
       lag(id) OVER along AS previous_log_id, lag(country) OVER along AS previous_country,
       epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER along AS gap_us
FROM user_logs
JOIN resolve_geo ON ip = remote_ip AND country <> ''
WINDOW along AS (PARTITION BY user_id ORDER BY timestamp, id)
QUALIFY country <> previous_country AND gap_us <= 3600000000
