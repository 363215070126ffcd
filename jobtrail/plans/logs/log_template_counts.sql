SELECT template, count(*) AS lines, sum(strlen(line))::BIGINT AS bytes,
       count(DISTINCT batch_id) AS jobs,
       count(DISTINCT batch_id) FILTER (outcome = 'FAILED') AS failed_jobs,
       count(DISTINCT batch_id) FILTER (outcome = 'SUCCEEDED') AS succeeded_jobs,
       failed_jobs / nullif(failed_jobs + succeeded_jobs, 0) AS failure_share
FROM templated_lines LEFT JOIN job_outcomes USING (batch_id) GROUP BY template
