-- The answer to each command's own call, once, read like a poll.
SELECT DISTINCT submission_id, observed_at, http_status,
       CASE WHEN http_status // 100 IS DISTINCT FROM 2 THEN 'fetch_error'
            WHEN s.body IS NULL THEN 'malformed' ELSE 'ok' END AS kind,
       id, state, app_id, app_diagnostic
FROM command_responses r
LEFT JOIN status_objects s ON s.body = if(http_status // 100 = 2, r.body, NULL)
