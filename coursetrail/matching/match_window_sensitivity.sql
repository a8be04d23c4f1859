-- The matches under each of five windows.
-- Uses: eligible_submissions, candidates_within_hour
WITH tries AS (
    SELECT submission_id, submission_type, unnest([1, 5, 10, 20, 60]) AS window_minutes
    FROM eligible_submissions
), matches AS (
    SELECT t.*, c.tier AS match_tier, c.id AS log_id
    FROM tries t
    LEFT JOIN (FROM candidates_within_hour WHERE NOT strict_url) c
           ON c.submission_id = t.submission_id
          AND abs(c.offset_us) <= t.window_minutes::BIGINT * 60000000
    QUALIFY row_number() OVER (PARTITION BY t.submission_id, window_minutes
                               ORDER BY tier, abs(offset_us), offset_us, id) = 1
), usual AS (
    SELECT submission_id, log_id AS usual_id FROM matches WHERE window_minutes = 20
)
SELECT window_minutes, submission_type,
       count(*) FILTER (match_tier = 1) AS tier_1,
       count(*) FILTER (match_tier = 2) AS tier_2,
       count(log_id) FILTER (match_tier = 3) AS tier_3,
       count(*) - count(log_id) AS unmatched,
       count(*) FILTER (log_id IS DISTINCT FROM usual_id) AS changed
FROM matches
JOIN usual USING (submission_id)
GROUP BY window_minutes, submission_type
