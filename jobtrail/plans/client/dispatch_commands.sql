SELECT submission_id, action, result, exit_code, api_url, url_source
FROM judged_commands c
JOIN (
    SELECT submission_id, 'usage' AS result, 0 AS exit_code FROM judged_commands
    WHERE action = 'help'
    UNION ALL SELECT submission_id, reject_reason, 1 FROM judged_commands WHERE action = 'reject'
    UNION ALL SELECT submission_id, result, exit_code FROM status_lookups
    UNION ALL SELECT submission_id, result, exit_code FROM kill_requests
    UNION ALL SELECT submission_id, outcome, exit_code FROM submit_and_follow
) USING (submission_id)
LEFT JOIN host_addresses h ON h.host_id = if(action IN ('help', 'reject'), NULL, c.host_id)
