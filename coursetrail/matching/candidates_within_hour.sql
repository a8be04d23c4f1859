-- Each submission paired with all its user's requests within an hour, for both ways to read URLs.
-- Uses: eligible_submissions, distinct_logs
WITH pairs AS (
    SELECT s.submission_id, s.assignment_id AS work, w.*, unnest([false, true]) AS strict_url,
           epoch_us(w.timestamp) - epoch_us(s.submitted_at) AS offset_us
    FROM eligible_submissions s
    JOIN distinct_logs w USING (user_id)
    WHERE abs(offset_us) <= 3600000000
)
SELECT *,
       work IN (assignment_id, in_context)
           OR if(strict_url,
                 list_contains(regexp_extract_all(url, '/assignments/(-?[0-9]+)', 1), work::TEXT),
                 contains(url, '/assignments/' || work)) AS refers,
       CASE WHEN refers AND submits THEN 1 WHEN refers AND participated = 1 THEN 2 ELSE 3 END
           AS tier
FROM pairs
