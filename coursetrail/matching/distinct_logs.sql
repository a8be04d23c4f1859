-- Each web request once, with whether it hands work in and the assignment that it is about.
SELECT DISTINCT *,
       list_contains(['submissions', 'assignment_submissions', 'quiz_submissions'],
                     web_application_controller)
           AND list_contains(['create', 'update', 'submit', 'finish', 'complete'],
                             web_application_action)
           AND list_contains(['POST', 'PUT'], http_method) AS submits,
       if(web_application_context_type = 'Assignment', web_application_context_id, NULL)
           AS in_context,
       coalesce(assignment_id, in_context,
                try_cast(regexp_extract(url, '/assignments/(\d+)', 1) AS BIGINT)) AS about
FROM web_logs
