SELECT ['day_user', 'day', 'user', 'total'][grouping(day, job_user) + 1] AS level, day, job_user,
       count(*) AS jobs, count(*) FILTER (outcome = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (outcome = 'FAILED') AS failed,
       count(*) FILTER (outcome = 'CANCELED') AS canceled,
       count(*) FILTER (outcome IN ('LOST_CONTACT', 'BAD_RESPONSE')) AS lost,
       count(*) FILTER (outcome = 'OPEN') AS still_open,
       succeeded / nullif(jobs - still_open, 0) AS success_rate,
       avg(run_seconds) FILTER (outcome = 'SUCCEEDED') AS mean_run_seconds
FROM (SELECT *, (submitted_at AT TIME ZONE 'UTC')::DATE AS day FROM job_runs)
GROUP BY CUBE (day, job_user) HAVING jobs > 0
