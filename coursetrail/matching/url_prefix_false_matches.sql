-- The submissions for which the two ways to read URLs disagree.
-- Uses: ranked_candidates
SELECT a.submission_id, a.id AS loose_log_id, a.tier AS loose_tier,
       b.id AS strict_log_id, b.tier AS strict_tier,
       a.remote_ip IS DISTINCT FROM b.remote_ip AS address_changed
FROM ranked_candidates a
JOIN ranked_candidates b USING (submission_id, place)
WHERE place = 1 AND NOT a.strict_url AND b.strict_url AND (a.id <> b.id OR a.tier <> b.tier)
