-- The location in each answer of the primary provider.
-- Uses: accepted_answers
SELECT ip, provider AS source, country, region, city, isp
FROM geo_primary
LEFT JOIN (FROM accepted_answers WHERE provider = 'primary') USING (ip)
