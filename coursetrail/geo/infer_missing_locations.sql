-- The commonest place in the network of each address without a country.
-- Uses: resolve_geo
WITH addresses AS (
    SELECT ip, nullif(regexp_replace(ip, '[^.:]*$', ''), '') AS network,
           coalesce(COLUMNS(['country', 'region', 'city']), '') AS '\0'
    FROM resolve_geo
), ballots AS (
    SELECT a.ip, n.country, n.region, n.city, count(n.ip) AS votes
    FROM addresses a
    LEFT JOIN (FROM addresses WHERE country <> '') n USING (network)
    WHERE a.country = ''
    GROUP BY ALL
)
SELECT *, (sum(votes) OVER (PARTITION BY ip))::BIGINT AS neighbours
FROM ballots
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY votes DESC, country, region, city) = 1
