SELECT kind, item, count(*) AS submissions, count(DISTINCT nullif(s.name, '')) AS names,
       count(DISTINCT s.login) AS logins,
       min(s.invoked_at) AS first_used, max(s.invoked_at) AS last_used,
       count(*) FILTER (outcome = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (outcome = 'FAILED') AS failed,
       failed / nullif(succeeded + failed, 0) AS failure_rate
FROM (SELECT DISTINCT submission_id, kind, item FROM explode_dependencies)
JOIN valid_submissions s USING (submission_id)
LEFT JOIN job_origins USING (submission_id)
LEFT JOIN job_outcomes USING (batch_id)
GROUP BY kind, item
