-- Folded logins with several rows.
WITH logins AS (
    SELECT *, lower(trim(unique_id, ' ')) AS folded_login,
           count(*) OVER (PARTITION BY user_id, unique_id) AS copies
    FROM pseudonyms
    WHERE user_id IS NOT NULL AND unique_id IS NOT NULL
)
SELECT folded_login, count(*) AS login_rows, count(DISTINCT unique_id) AS spellings,
       count(DISTINCT user_id) AS users, max(copies) AS most_copies,
       (SELECT count(*) FROM audit_requests WHERE lower(trim(username, ' ')) = folded_login)
           AS requests
FROM logins
GROUP BY folded_login
HAVING count(*) > 1
