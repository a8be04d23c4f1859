-- Submission forensics, repeats included, with the UTC time that orders its rows.
-- Uses: forensic_findings
SELECT * EXCLUDE (strict_url, repeats, submission_id, copy_no)
FROM (SELECT *, unnest(range(repeats)) AS copy_no FROM forensic_findings WHERE NOT strict_url)
