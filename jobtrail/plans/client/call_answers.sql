WITH made AS (
    SELECT *, CASE WHEN kind IS NULL THEN 'unrecorded' WHEN http_status IS NULL THEN 'unanswered'
                   WHEN kind = 'fetch_error' THEN 'refused' WHEN action = 'kill' THEN 'accepted'
                   WHEN kind = 'malformed' THEN 'malformed'
                   WHEN action = 'submit' AND coalesce(id, '') = '' THEN 'no_id'
                   ELSE 'accepted' END AS result,
           action = 'submit' AND result = 'accepted' AS started
    FROM judged_commands
    LEFT JOIN decoded_answers USING (submission_id)
    LEFT JOIN (SELECT DISTINCT submission_id, body FROM command_responses) USING (submission_id)
    LEFT JOIN host_addresses USING (host_id)
    WHERE action IN ('submit', 'status', 'kill')
)
SELECT submission_id, action, http_status, result,
       if(result = 'refused', coalesce(body, ''), NULL) AS refusal,
       if(started, id, coalesce(status_batch_id, kill_batch_id)) AS batch_id,
       if(started, nullif(app_id, ''), NULL) AS app_id,
       if(started, link_start || nullif(app_id, '') || '/1/', NULL) AS history_link
FROM made
