-- Each resubmission beside the attempt before it.
-- Uses: eligible_submissions, winners
SELECT submission_id, lag(submission_id) OVER along AS previous_id,
       epoch_us(submitted_at) - lag(epoch_us(submitted_at)) OVER along AS gap_us,
       score, lag(score) OVER along AS previous_score,
       nullif(remote_ip, '') <> lag(nullif(remote_ip, '')) OVER along AS address_changed,
       nullif(user_agent, '') <> lag(nullif(user_agent, '')) OVER along AS agent_changed
FROM eligible_submissions s
LEFT JOIN (FROM winners WHERE tier < 3) USING (submission_id)
WINDOW along AS (PARTITION BY s.user_id, s.assignment_id ORDER BY submitted_at, submission_id)
QUALIFY previous_id IS NOT NULL
