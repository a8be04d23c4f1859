-- For each date, the log rows that are past the cutoff, and those of them that a request holds.
-- Uses: select_logins
WITH held AS (
    SELECT DISTINCT id
    FROM web_logs w JOIN select_logins USING (user_id)
    WHERE start_utc < end_utc
      AND w.timestamp >= start_utc - INTERVAL 20 MINUTE
      AND w.timestamp < end_utc + INTERVAL 20 MINUTE
), judged AS (
    SELECT DISTINCT w.id, w.timestamp::DATE::VARCHAR AS log_date,
           w.timestamp < TIMESTAMP '2026-01-01 05:00:00' AS is_old, held.id IS NOT NULL AS is_held
    FROM web_logs w LEFT JOIN held ON held.id = w.id
    WHERE w.timestamp IS NOT NULL
)
SELECT log_date, count(*) AS rows_before,
       count(*) FILTER (is_old AND NOT is_held) AS rows_left_out,
       count(*) FILTER (is_old AND is_held) AS rows_held,
       count(*) FILTER (is_held OR NOT is_old) AS rows_after
FROM judged
GROUP BY log_date
