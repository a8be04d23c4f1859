-- Addresses and traffic by the country that each provider gives.
-- Uses: accepted_answers
SELECT if(p.ip IS NULL, '(rejected)', coalesce(nullif(p.country, ''), '(blank)'))
           AS primary_country,
       if(f.ip IS NULL, '(rejected)', coalesce(nullif(f.country, ''), '(blank)'))
           AS fallback_country,
       count(DISTINCT remote_ip) AS addresses,
       count(DISTINCT remote_ip) FILTER (nullif(p.city, '') = f.city) AS same_city,
       count(DISTINCT id) AS log_rows
FROM web_logs
LEFT JOIN (FROM accepted_answers WHERE provider = 'primary') p ON p.ip = remote_ip
LEFT JOIN (FROM accepted_answers WHERE provider = 'fallback') f ON f.ip = remote_ip
WHERE remote_ip <> ''
GROUP BY ALL
