SELECT batch_id, arg_min(job_user, seq) AS job_user, arg_min(name, seq) AS job_name,
       arg_min(batch_type, seq) AS batch_type, outcome, arg_min(observed_at, seq) AS submitted_at,
       arg_min(observed_at, seq) FILTER (state = 'RUNNING') AS started_at,
       min(observed_at) FILTER (seq = stop_seq) AS ended_at,
       arg_max(observed_at, seq) AS last_seen_at,
       if(started_at < submitted_at, 0, (epoch_us(started_at) - epoch_us(submitted_at)) / 1e6)
           AS wait_seconds,
       if(ended_at < started_at, 0, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6)
           AS run_seconds,
       count(*) AS polls
FROM followed_polls JOIN job_outcomes USING (batch_id)
GROUP BY batch_id, outcome
