-- Each audited login's submissions with their winning web requests.
-- Uses: forensics_with_utc
SELECT * EXCLUDE (utc) FROM forensics_with_utc
