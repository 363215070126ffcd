WITH uses AS (
    SELECT DISTINCT batch_id, o.invoked_at, outcome, started_at, ended_at, last_seen_at,
           unnest(args) AS arg
    FROM job_origins o JOIN job_runs USING (batch_id) JOIN valid_submissions USING (submission_id)
), pairs AS (
    SELECT r.batch_id, r.arg[7:] AS path, r.invoked_at AS instant, w.batch_id AS writer, w.ended_at,
           w.outcome = 'SUCCEEDED' AND w.ended_at <= instant AS good,
           w.outcome IN ('FAILED', 'CANCELED') AND w.ended_at <= instant AS bad,
           w.started_at <= instant AND w.last_seen_at > instant AS active,
           max(if(good, w.ended_at, NULL)) OVER (PARTITION BY r.batch_id, r.arg) AS written_at
    FROM uses r LEFT JOIN uses w ON w.arg = 'output=' || r.arg[7:] AND w.batch_id != r.batch_id
    WHERE r.arg LIKE 'input=_%'
)
SELECT batch_id, path, min(writer) FILTER (good AND ended_at = written_at) AS source_id,
       (epoch_us(instant) - epoch_us(written_at)) / 1e6 AS age_seconds,
       count(*) FILTER (bad AND coalesce(ended_at > written_at, true)) AS failed_writers,
       count(*) FILTER (active) AS active_writers,
       CASE WHEN active_writers > 0 THEN 'being_written' WHEN failed_writers > 0 THEN 'after_failure'
            WHEN source_id IS NULL THEN 'no_source' ELSE 'sound' END AS verdict
FROM pairs
GROUP BY batch_id, path, instant, written_at
