SELECT submission_id, batch_id,
       CASE WHEN batch_id NOT IN (SELECT batch_id FROM status_polls) THEN 'unknown_job'
            WHEN e.seq IS NULL THEN 'unconfirmed'
            WHEN e.observed_at < invoked_at THEN 'already_ended'
            WHEN e.state = 'CANCELED' THEN 'canceled' ELSE 'ended_otherwise' END AS verdict,
       (SELECT last(p.state ORDER BY p.observed_at, p.seq) FROM distinct_polls p
        WHERE p.batch_id = k.batch_id AND p.state IS NOT NULL AND p.observed_at <= k.invoked_at)
           AS state_before,
       if(e.observed_at < invoked_at, NULL, (epoch_us(e.observed_at) - epoch_us(invoked_at)) / 1e6)
           AS latency_seconds
FROM kill_requests k
LEFT JOIN (SELECT * FROM distinct_polls WHERE is_terminal
           QUALIFY seq = min(seq) OVER (PARTITION BY batch_id)) e USING (batch_id)
WHERE result = 'sent'
