-- The first 25 matches of each stratum by digest.
-- Uses: eligible_submissions, winners
SELECT submission_id, tier AS match_tier, submission_type, id AS log_id,
       (row_number() OVER (stratum ORDER BY sha256('review:' || submission_id)))::INT AS draw_no,
       greatest(count(*) OVER stratum / 25, 1) AS weight
FROM eligible_submissions
JOIN winners USING (submission_id)
WINDOW stratum AS (PARTITION BY tier, submission_type)
QUALIFY draw_no <= 25
