-- The similarity of all footprints that have anything in common.
WITH clients AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, remote_ip, user_agent FROM web_logs)
    WHERE user_id IS NOT NULL AND remote_ip <> '' AND user_agent <> ''
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM clients a
JOIN clients b USING (remote_ip, user_agent)
WHERE a.user_id < b.user_id AND least(a.size, b.size) >= 4
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING similarity >= 0.5
