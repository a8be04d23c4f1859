-- Matches with ties, rival addresses or a shared winner.
-- Uses: ranked_candidates, winners
WITH reuse AS (
    SELECT id, count(DISTINCT work) AS assignments_won FROM winners GROUP BY id
)
SELECT w.submission_id, w.id AS log_id, w.tier AS match_tier,
       count(*) FILTER (abs(c.offset_us) = abs(w.offset_us)) AS tied_rows,
       count(DISTINCT nullif(c.remote_ip, '')) AS addresses, assignments_won
FROM winners w
JOIN ranked_candidates c USING (submission_id, strict_url, tier)
JOIN reuse ON reuse.id = w.id
GROUP BY w.submission_id, w.id, w.tier, assignments_won
HAVING tied_rows > 1 OR addresses > 1 OR assignments_won > 1
