-- The location in each answer of the fallback provider.
-- Uses: accepted_answers
SELECT ip, provider AS source, country, region, city, isp
FROM geo_fallback
LEFT JOIN (FROM accepted_answers WHERE provider = 'fallback') USING (ip)
