-- Each timed web request of a known user once, with its local time.
-- Uses: distinct_logs
SELECT *, timezone('America/New_York', timezone('UTC', timestamp)) AS wall
FROM distinct_logs
WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
