SELECT batch_id, job_name, run_seconds, (count(*) OVER recent)::INT AS baseline_runs,
       median(run_seconds) OVER recent AS baseline_seconds, run_seconds / baseline_seconds AS ratio
FROM job_runs WHERE outcome = 'SUCCEEDED' AND job_name != '' AND run_seconds IS NOT NULL
WINDOW recent AS (
    PARTITION BY job_name ORDER BY submitted_at, batch_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_runs >= 3 AND baseline_seconds > 0 AND run_seconds > 2 * baseline_seconds
