WITH marked AS (
    SELECT *, pos = min(pos) FILTER (
                  role = 'word' AND regexp_matches(token, '\.jar$|\.py$|^local://|^oss://')
              ) OVER (PARTITION BY submission_id) AS is_resource
    FROM command_tokens
), fields AS (
    SELECT submission_id,
           arg_max(value, pos) FILTER (token = '--name') AS name,
           arg_max(value, pos) FILTER (token IN ('--class', '-c')) AS class_name,
           min(token) FILTER (is_resource) AS resource,
           arg_max(value, pos) FILTER (token = '--proxy-user') AS proxy_user,
           arg_max(value, pos) FILTER (token = '--queue') AS queue,
           arg_max(value, pos) FILTER (token = '--status') AS status_batch_id,
           arg_max(value, pos) FILTER (token = '--kill') AS kill_batch_id,
           arg_max(value, pos) FILTER (token = '--driver-cores') AS driver_cores,
           arg_max(value, pos) FILTER (token = '--deploy-mode') AS deploy_mode,
           list(token ORDER BY pos) FILTER (role = 'word' AND is_resource IS NOT TRUE) AS args,
           flatten(list(if(value IS NULL, [token], [token, value]) ORDER BY pos) FILTER (
               role = 'unknown' OR role = 'option' AND value IS NULL OR token = '--properties-file'
               OR token = '--conf' AND strpos(value, '=') <= 1)) AS dropped_tokens
    FROM marked GROUP BY ALL
), lists AS (
    SELECT submission_id,
           list(item ORDER BY pos) FILTER (kind = 'py_files') AS py_files,
           list(item ORDER BY pos) FILTER (kind = 'files') AS files,
           list(item ORDER BY pos) FILTER (kind = 'jars') AS jars,
           list(item ORDER BY pos) FILTER (kind = 'archives') AS archives,
           list(item ORDER BY pos) FILTER (kind = 'packages') AS packages,
           list(item ORDER BY pos) FILTER (kind = 'repositories') AS repositories
    FROM explode_dependencies GROUP BY ALL
), confs AS (
    SELECT submission_id, list(key || '=' || value ORDER BY key) AS conf FROM user_conf GROUP BY ALL
)
SELECT submission_id, name, class_name, resource,
       if(resource LIKE '%.py', 'PYSPARK', 'SPARK') AS batch_type,
       proxy_user, queue, status_batch_id, kill_batch_id, driver_cores, deploy_mode,
       coalesce(args, []) AS args, coalesce(py_files, []) AS py_files,
       coalesce(files, []) AS files, coalesce(jars, []) AS jars,
       coalesce(archives, []) AS archives, coalesce(packages, []) AS packages,
       coalesce(repositories, []) AS repositories, coalesce(conf, []) AS conf,
       coalesce(dropped_tokens, []) AS dropped_tokens
FROM commands
LEFT JOIN fields USING (submission_id)
LEFT JOIN lists USING (submission_id)
LEFT JOIN confs USING (submission_id)
