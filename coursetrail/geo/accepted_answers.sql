-- The location in each accepted answer of either provider.
WITH objects AS (
    SELECT ip, provider,
           if(status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS j
    FROM (SELECT *, 'primary' AS provider FROM geo_primary
          UNION ALL
          SELECT *, 'fallback' FROM geo_fallback)
)
SELECT ip, provider,
       if(provider = 'primary', (j ->> 'country'), (j ->> 'country_code')) AS country,
       j ->> 'region' AS region,
       j ->> 'city' AS city,
       if(provider = 'primary', (j ->> 'org'),
          coalesce(nullif((j ->> '$.connection.isp'), ''), (j ->> '$.connection.org'))) AS isp
FROM objects
WHERE j IS NOT NULL AND (provider = 'primary' OR json_extract(j, '$.success')::TEXT = 'true')
