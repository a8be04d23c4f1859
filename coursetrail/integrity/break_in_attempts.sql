-- Bursts of five or more failed sign-ins, with the users who came to the address before and after.
WITH timed AS (
    SELECT DISTINCT *, remote_ip AS ip FROM web_logs WHERE timestamp IS NOT NULL AND remote_ip <> ''
), failed AS (
    SELECT ip, timestamp,
           timestamp > lag(timestamp) OVER (PARTITION BY ip ORDER BY timestamp)
               + INTERVAL 20 MINUTE AS opens
    FROM timed
    WHERE web_application_controller = 'login' AND web_application_action = 'create'
      AND http_status BETWEEN 400 AND 499
), bursts AS (
    SELECT ip, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS failures
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY timestamp) AS burst
          FROM failed)
    GROUP BY ip, burst
    HAVING failures >= 5
), met AS (
    SELECT *, since BETWEEN started_at AND ended_at + INTERVAL 24 HOUR AS is_new
    FROM bursts
    LEFT JOIN (SELECT ip, user_id, min(timestamp) AS since
               FROM timed WHERE user_id IS NOT NULL GROUP BY ALL) USING (ip)
)
SELECT ip, started_at, ended_at, failures,
       count(*) FILTER (since < started_at) AS known_users, count(*) FILTER (is_new) AS new_users,
       first(user_id ORDER BY since, user_id) FILTER (is_new) AS first_user_id,
       min(since) FILTER (is_new) AS arrived_at
FROM met
GROUP BY ip, started_at, ended_at, failures
