SELECT submission_id, status_batch_id AS asked_id, coalesce(kind, 'unrecorded') AS result,
       (kind != 'ok')::INT AS exit_code, id AS reported_id, state, app_id,
       link_start || nullif(app_id, '') || '/1/' AS history_link,
       nullif(app_diagnostic, '') AS diagnostic
FROM judged_commands
LEFT JOIN decoded_answers USING (submission_id)
LEFT JOIN host_addresses USING (host_id)
WHERE action = 'status'
