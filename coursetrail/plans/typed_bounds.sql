-- Both bounds of every audit request, as wall clock and in UTC; null where they cannot be read.
WITH texts AS (
    SELECT request_id, 'start' AS side, start_text AS text FROM audit_requests
    UNION ALL
    SELECT request_id, 'end', end_text FROM audit_requests
), spaced AS (
    SELECT request_id, side, trim(regexp_replace(text, '[\s\v\p{Z}]+', ' ', 'g')) AS text FROM texts
), walls AS (
    SELECT request_id, side,
           CASE WHEN text NOT LIKE '0000%' AND regexp_full_match(
                    text, '\d{4}-\d\d?-\d\d?([Tt ]([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?')
                THEN try_strptime(replace(upper(text), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
           END AS wall
    FROM spaced
), latest AS (
    SELECT *, timezone('UTC', timezone('America/New_York', wall)) AS utc FROM walls
)
SELECT request_id, side, wall,
       CASE WHEN timezone('America/New_York', timezone('UTC', utc - INTERVAL 1 HOUR)) = wall
            THEN utc - INTERVAL 1 HOUR ELSE utc END AS utc
FROM latest
