SELECT batch_id, seq, observed_at,
       CASE WHEN http_status // 100 IS DISTINCT FROM 2 THEN 'fetch_error'
            WHEN s.body IS NULL THEN 'malformed' ELSE 'ok' END AS kind,
       s.* EXCLUDE (body), coalesce(state IN ('FINISHED', 'ERROR', 'CANCELED'), false)
           AS is_terminal
FROM status_polls p LEFT JOIN status_objects s ON s.body = if(http_status // 100 = 2, p.body, NULL)
