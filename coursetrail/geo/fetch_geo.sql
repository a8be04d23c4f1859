-- Every call that locating the log's addresses takes.
-- Uses: resolve_geo
SELECT ip, 'primary' AS provider, status, body, source = 'primary' AS accepted
FROM resolve_geo LEFT JOIN geo_primary USING (ip)
UNION ALL
SELECT ip, 'fallback', status, body, source = 'fallback'
FROM resolve_geo LEFT JOIN geo_fallback USING (ip)
WHERE source <> 'primary'
