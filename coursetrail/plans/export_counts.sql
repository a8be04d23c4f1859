-- The size of each output of each folder.
-- Uses: audit_manifest
SELECT folder, unnest(['activity', 'submissions', 'summary']) AS kind, request_id,
       unnest([activity_rows, submission_rows, summary_rows]) AS row_count
FROM audit_manifest
WHERE status = 'written'
