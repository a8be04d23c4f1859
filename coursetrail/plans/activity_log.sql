-- Each audited login's web requests.
-- Uses: activity_with_utc
SELECT * EXCLUDE (utc) FROM activity_with_utc
