-- Pairs of users with a private address or session in common.
WITH holders AS (
    SELECT user_id, 'address' AS kind, remote_ip AS token FROM web_logs
    UNION
    SELECT user_id, 'session', session_id FROM web_logs
), private AS (
    FROM holders
    WHERE user_id IS NOT NULL AND token <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, token) <= 10
)
SELECT a.user_id AS user_a, b.user_id AS user_b,
       count(*) FILTER (kind = 'address') AS shared_addresses,
       count(*) FILTER (kind = 'session') AS shared_sessions
FROM private a
JOIN private b USING (kind, token)
WHERE a.user_id < b.user_id
GROUP BY ALL
