-- Each user's addresses.
-- Uses: user_logs, resolve_geo
SELECT user_id, ip,
       concat_ws(', ', nullif(city, ''), nullif(region, ''), nullif(country, '')) AS place, isp,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) AS log_rows,
       count(DISTINCT wall::DATE) AS active_days,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
FROM user_logs
JOIN resolve_geo ON ip = remote_ip
GROUP BY user_id, ip, place, isp
