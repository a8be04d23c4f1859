-- Every pair of coinciding submissions, counted per pair of users.
-- Uses: eligible_submissions, winners
WITH hand_ins AS (
    SELECT s.user_id, s.assignment_id, remote_ip, epoch_us(submitted_at) AS at_us
    FROM eligible_submissions s
    JOIN winners USING (submission_id)
    WHERE tier < 3 AND remote_ip <> ''
      AND lower(submission_type) NOT IN ('external_tool', 'basic_lti_launch')
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(DISTINCT assignment_id) AS assignments,
       count(DISTINCT remote_ip) AS addresses, min(abs(a.at_us - b.at_us)) AS closest_us
FROM hand_ins a
JOIN hand_ins b USING (assignment_id, remote_ip)
WHERE a.user_id < b.user_id AND abs(a.at_us - b.at_us) <= 600000000
GROUP BY a.user_id, b.user_id
HAVING count(DISTINCT assignment_id) >= 2
