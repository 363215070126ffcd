-- Each host's server address, and the start of its history links.
SELECT host_id,
       server || if(server LIKE '%/', '', '/') || if(server LIKE '%/api/v1%', '', 'api/v1')
           AS api_url,
       CASE WHEN sys_props.server_url IS NOT NULL THEN 'sys_props'
            WHEN env_vars.server_url IS NOT NULL THEN 'env_vars'
            WHEN conf_file.server_url IS NOT NULL THEN 'conf_file' ELSE 'default' END AS url_source,
       regexp_replace(regexp_replace(nullif(history, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                      '/$', '') || '/history/' AS link_start
FROM (
    SELECT *, coalesce(sys_props.server_url, env_vars.server_url, conf_file.server_url,
                       'http://localhost:10099') AS server,
           coalesce(sys_props.history_url, env_vars.history_url, conf_file.history_url) AS history
    FROM host_settings
)
