SELECT submission_id,
       CASE action WHEN 'submit' THEN 'requests' WHEN 'reject' THEN 'rejects' ELSE 'control' END
           AS route,
       action, coalesce(c.reject_reason, status_batch_id, kill_batch_id, resource) AS subject,
       deploy_warning
FROM classify_submissions c JOIN parse_submissions USING (submission_id) WHERE action != 'help'
