SELECT date_trunc('week', c.invoked_at AT TIME ZONE 'UTC')::DATE AS week, c.batch_type,
       count(*) AS attempts, count(*) FILTER (action = 'submit') AS valid,
       count(batch_id) AS accepted,
       count(*) FILTER (started_at IS NOT NULL OR outcome = 'SUCCEEDED') AS started,
       count(*) FILTER (outcome = 'SUCCEEDED') AS succeeded
FROM judged_commands c LEFT JOIN job_origins USING (submission_id)
LEFT JOIN job_runs USING (batch_id)
WHERE action = 'submit' OR reject_reason LIKE 'MISSING%'
GROUP BY ALL
