-- Runs of bad 15-minute slots.
WITH slotted AS (
    SELECT DISTINCT id, user_id, http_status BETWEEN 500 AND 599 AS failed,
           time_bucket(INTERVAL 15 MINUTE, timestamp) AS slot
    FROM web_logs
    WHERE timestamp IS NOT NULL
), bad AS (
    SELECT slot, slot - row_number() OVER (ORDER BY slot) * INTERVAL 15 MINUTE AS run
    FROM slotted
    GROUP BY slot
    HAVING count(*) FILTER (failed) >= greatest(3, count(*) / 4)
)
SELECT min(slot) AS started_at, max(slot) + INTERVAL 15 MINUTE AS ended_at, count(*) AS log_rows,
       count(*) FILTER (failed) AS errors, count(DISTINCT user_id) FILTER (failed) AS users_affected
FROM slotted
JOIN bad USING (slot)
GROUP BY run
