-- Submission forensics with whole ids in URLs and without repeats.
-- Uses: forensic_findings
SELECT * EXCLUDE (strict_url, repeats, utc) FROM forensic_findings WHERE strict_url
