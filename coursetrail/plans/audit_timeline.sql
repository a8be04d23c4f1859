-- The web requests and submissions of each audit request, in one sequence.
-- Uses: audited_logs, audited_submissions, best_match
WITH merged (request_id, utc, kind, event_id, matched_log_id) AS (
    SELECT request_id, timestamp, 'log', id, NULL FROM audited_logs
    UNION ALL
    SELECT request_id, submitted_at, 'submission', submission_id, log_id
    FROM audited_submissions
    JOIN best_match USING (submission_id)
)
SELECT request_id, row_number() OVER along AS position, kind, event_id,
       timezone('America/New_York', timezone('UTC', utc)) AS local_time,
       epoch_us(utc) - lag(epoch_us(utc)) OVER along AS pause_us, matched_log_id
FROM merged
WINDOW along AS (PARTITION BY request_id ORDER BY utc, kind, event_id)
