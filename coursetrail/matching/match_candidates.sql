-- All candidates of every eligible submission.
-- Uses: eligible_submissions, ranked_candidates
SELECT submission_id, coalesce(place, 1) AS candidate_rank, id AS log_id,
       coalesce(tier, 3) AS match_tier, offset_us, remote_ip
FROM eligible_submissions
LEFT JOIN (FROM ranked_candidates WHERE NOT strict_url) USING (submission_id)
