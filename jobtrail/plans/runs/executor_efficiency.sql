SELECT batch_id, count(*) AS executors, count(*) FILTER (tasks = 0) AS idle_executors,
       max(u.peak_mib) FILTER (u.peak_mib >= 0) AS peak_mib, executor_mib, executor_cores,
       sum(greatest(executor_mib - u.peak_mib, 0) / 1024 * alive_ms / 3600000)
           FILTER (executor_mib >= 0 AND u.peak_mib >= 0 AND alive_ms >= 0) AS unused_gib_hours,
       sum(task_ms) FILTER (task_ms >= 0 AND alive_ms >= 0)
           / nullif(sum(alive_ms) FILTER (task_ms >= 0 AND alive_ms >= 0) * executor_cores, 0)
           AS core_share,
       max(task_ms) / median(task_ms) FILTER (task_ms > 0) AS skew
FROM (SELECT DISTINCT * FROM executor_usage) u
LEFT JOIN job_origins USING (batch_id)
LEFT JOIN requested_resources USING (submission_id)
GROUP BY batch_id, executor_mib, executor_cores
