WITH charged AS (
    SELECT date_trunc('month', started_at AT TIME ZONE 'UTC')::DATE AS month,
           unnest(list_concat([queue], [queue[:i - 1] FOR i IN range(2, length(queue) + 1)
                                        IF queue[i] = '.'])) AS queue,
           total_cores + total_mib IS NOT NULL AS priced, total_cores, total_mib, run_seconds
    FROM job_origins JOIN job_runs USING (batch_id) JOIN requested_resources USING (submission_id)
    WHERE run_seconds IS NOT NULL
)
SELECT month, queue, count(*) AS jobs, count(*) FILTER (NOT priced) AS unpriced,
       coalesce(sum(total_cores * run_seconds / 3600) FILTER (priced), 0) AS core_hours,
       coalesce(sum(total_mib / 1024 * run_seconds / 3600) FILTER (priced), 0) AS gib_hours
FROM charged GROUP BY ALL
