WITH hosts AS (
    SELECT host_id, host_name,
           [sys_props.server_url, env_vars.server_url, conf_file.server_url] AS servers,
           [sys_props.username, env_vars.username, conf_file.username] AS users,
           [sys_props.history_url, env_vars.history_url, conf_file.history_url] AS histories
    FROM host_settings
), made AS (
    SELECT * FROM judged_commands LEFT JOIN decoded_answers USING (submission_id)
    WHERE action IN ('submit', 'status', 'kill')
)
SELECT host_id, host_name, api_url, url_source, list_any_value(users) AS username,
       CASE WHEN users[1] IS NOT NULL THEN 'sys_props' WHEN users[2] IS NOT NULL THEN 'env_vars'
            WHEN users[3] IS NOT NULL THEN 'conf_file' ELSE 'default' END AS username_source,
       list_count(servers || users) = 0 AS using_defaults,
       list_any_value(histories) AS history_url,
       if(list_unique(servers) > 1, ['server_url'], [])
           || if(list_unique(users) > 1, ['username'], [])
           || if(list_unique(histories) > 1, ['history_url'], []) AS shadowed,
       count(submission_id) AS calls, count(*) FILTER (kind = 'fetch_error') AS failed_calls,
       max(invoked_at) AS last_call_at
FROM hosts JOIN host_addresses USING (host_id) LEFT JOIN made USING (host_id)
GROUP BY ALL
