-- The whole winning log row of each submission that has one.
-- Uses: ranked_candidates
SELECT * FROM ranked_candidates WHERE place = 1 AND NOT strict_url
