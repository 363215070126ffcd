SELECT submission_id, action, reject_reason,
       CASE WHEN action != 'submit' OR lower(coalesce(deploy_mode, '')) IN ('', 'cluster') THEN NULL
            WHEN lower(deploy_mode) = 'client' THEN 'CLIENT_UNSUPPORTED'
            ELSE 'INVALID_MODE' END AS deploy_warning
FROM judged_commands
