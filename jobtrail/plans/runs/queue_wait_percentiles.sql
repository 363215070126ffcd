SELECT queue, count(*) AS jobs, count(wait_seconds) AS started,
       quantile_cont(wait_seconds, 0.5) AS p50, quantile_cont(wait_seconds, 0.9) AS p90,
       quantile_cont(wait_seconds, 0.99) AS p99, max(wait_seconds) AS max_wait
FROM job_origins JOIN job_runs USING (batch_id) GROUP BY queue
