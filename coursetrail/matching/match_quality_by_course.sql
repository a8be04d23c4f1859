-- The tiers and the median distance of each course's matches.
-- Uses: best_match
SELECT c.id AS course_id, c.name AS course_name, count(*) AS submissions,
       count(*) FILTER (match_tier = 1) AS tier_1,
       count(*) FILTER (match_tier = 2) AS tier_2,
       count(log_id) FILTER (match_tier = 3) AS tier_3,
       count(*) - count(log_id) AS unmatched,
       median(distance_us::DOUBLE) AS median_distance_us
FROM best_match m, submissions s, assignments a, courses c
WHERE s.id = m.submission_id AND a.id = s.assignment_id
  AND a.context_type = 'Course' AND c.id = a.context_id
GROUP BY c.id, c.name
