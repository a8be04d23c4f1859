-- The match of every eligible submission.
-- Uses: eligible_submissions, winners
SELECT submission_id, coalesce(tier, 3) AS match_tier, id AS log_id, timestamp AS log_time,
       remote_ip, abs(offset_us) AS distance_us
FROM eligible_submissions
LEFT JOIN winners USING (submission_id)
