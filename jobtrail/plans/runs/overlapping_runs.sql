SELECT j.batch_id, j.job_name, count(*) AS blockers,
       first(b.batch_id ORDER BY b.last_seen_at DESC, b.batch_id) AS blocker_id,
       greatest(0, epoch_us(least(j.last_seen_at, max(b.last_seen_at)))
                   - epoch_us(j.submitted_at)) / 1e6 AS overlap_seconds
FROM job_runs j JOIN job_runs b ON b.job_name = j.job_name AND b.last_seen_at > j.submitted_at
WHERE j.job_name != '' AND (b.submitted_at, b.batch_id) < (j.submitted_at, j.batch_id)
GROUP BY j.batch_id, j.job_name, j.submitted_at, j.last_seen_at
