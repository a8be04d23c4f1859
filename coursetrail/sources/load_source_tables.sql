-- The rows, nulls and empty strings of every column of the platform's tables.
WITH measures AS (
    SELECT 'web_logs' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::TEXT, ''))] AS '\0'
        FROM web_logs) ON COLUMNS(*))
    UNION ALL
    SELECT 'submissions' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::TEXT, ''))] AS '\0'
        FROM submissions) ON COLUMNS(*))
    UNION ALL
    SELECT 'pseudonyms' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::TEXT, ''))] AS '\0'
        FROM pseudonyms) ON COLUMNS(*))
    UNION ALL
    SELECT 'assignments' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::TEXT, ''))] AS '\0'
        FROM assignments) ON COLUMNS(*))
    UNION ALL
    SELECT 'courses' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::TEXT, ''))] AS '\0'
        FROM courses) ON COLUMNS(*))
    UNION ALL
    SELECT 'enrollments' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::TEXT, ''))] AS '\0'
        FROM enrollments) ON COLUMNS(*))
    UNION ALL
    SELECT 'quizzes' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::TEXT, ''))] AS '\0'
        FROM quizzes) ON COLUMNS(*))
    UNION ALL
    SELECT 'lms_conversations' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::TEXT, ''))] AS '\0'
        FROM lms_conversations) ON COLUMNS(*))
    UNION ALL
    SELECT 'discussion_topics' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::TEXT, ''))] AS '\0'
        FROM discussion_topics) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value[1] AS row_count,
       value[1] - value[2] AS null_count, value[2] - value[3] AS empty_count
FROM measures
