-- The rows of each folder's activity extract, with their runs of equal times numbered.
-- Uses: activity_with_utc, folder_owners
WITH marked AS (
    SELECT folder, r.*,
           timestamp_est IS DISTINCT FROM
               lag(timestamp_est) OVER (PARTITION BY folder ORDER BY utc) AS opens
    FROM folder_owners
    JOIN activity_with_utc r USING (request_id)
)
SELECT folder, count(*) FILTER (opens) OVER (PARTITION BY folder ORDER BY utc) AS block_no,
       * EXCLUDE (folder, request_id, utc, opens)
FROM marked
