SELECT batch_id, r.job_user, job_name, stop_seq, app_state, diagnostic,
       CASE WHEN diagnostic IS NULL THEN 'app_state'
            WHEN app_state IN ('FAILED', 'KILLED') THEN 'both' ELSE 'diagnostic' END AS evidence
FROM job_runs r JOIN job_outcomes USING (batch_id) JOIN stop_rows USING (batch_id)
WHERE r.outcome = 'SUCCEEDED' AND (app_state IN ('FAILED', 'KILLED') OR diagnostic IS NOT NULL)
