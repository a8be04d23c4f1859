-- The candidates within 20 minutes, best first.
-- Uses: candidates_within_hour
SELECT *, row_number() OVER (PARTITION BY submission_id, strict_url
                             ORDER BY tier, abs(offset_us), offset_us, id) AS place
FROM candidates_within_hour
WHERE abs(offset_us) <= 1200000000
