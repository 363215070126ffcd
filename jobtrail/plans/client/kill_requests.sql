SELECT submission_id, kill_batch_id AS batch_id, login, invoked_at, http_status,
       CASE WHEN kind IS NULL THEN 'unrecorded' WHEN http_status BETWEEN 200 AND 299 THEN 'sent'
            ELSE 'failed' END AS result,
       CASE result WHEN 'sent' THEN 0 WHEN 'failed' THEN 1 END AS exit_code
FROM judged_commands LEFT JOIN decoded_answers USING (submission_id)
WHERE action = 'kill'
