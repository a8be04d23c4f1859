-- The log with locations.
-- Uses: resolve_geo
SELECT id, user_id, timestamp, remote_ip, country, region, city, isp, url
FROM web_logs
LEFT JOIN resolve_geo ON ip = remote_ip
