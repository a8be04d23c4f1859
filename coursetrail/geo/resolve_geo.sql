-- One location per address in the log.
-- Uses: distinct_ips, accepted_answers
SELECT ip, coalesce(provider, 'none') AS source, country, region, city, isp
FROM distinct_ips
LEFT JOIN accepted_answers USING (ip)
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY provider = 'fallback') = 1
