-- Traffic per place, at four levels.
-- Uses: resolve_geo
WITH located AS (
    SELECT id, user_id, ip, unnest([0, 1, 2, 3]) AS level,
           coalesce(nullif(COLUMNS(['country', 'region', 'city']), ''), '(unknown)') AS '\0'
    FROM web_logs
    LEFT JOIN resolve_geo ON ip = remote_ip
)
SELECT level, if(level >= 1, country, '(all)') AS country,
       if(level >= 2, region, '(all)') AS region, if(level = 3, city, '(all)') AS city,
       count(DISTINCT id) AS log_rows, count(DISTINCT user_id) AS users,
       count(DISTINCT ip) AS addresses
FROM located
GROUP BY 1, 2, 3, 4
