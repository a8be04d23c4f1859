-- The host, path, deciding site rule and verdict of every page. Without a site rule, a page is
-- blocked if its URL has one of the blocked words.
WITH sites (verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), split AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '(?s)://(.*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_extract(lowered, '[^/?#]*') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           list_has_any(regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'),
                        ['adult', 'bets', 'betting', 'casino', 'escort', 'jackpot', 'payday',
                         'pills', 'poker', 'porn', 'spam', 'viagra', 'warez', 'xxx']) AS has_word
    FROM pages
)
SELECT page_id, split.host, split.path, sites.host || sites.path AS rule,
       coalesce(sites.verdict, if(has_word, 'block', 'allow')) AS verdict
FROM split
LEFT JOIN sites
    ON ends_with('.' || split.host, '.' || sites.host) AND starts_with(split.path, sites.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(sites.host || sites.path) DESC) = 1
