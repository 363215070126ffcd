SELECT submission_id, batch_id, l.state AS told_state, p.state AS polled_state,
       (epoch_us(invoked_at) - epoch_us(observed_at)) / 1e6 AS stale_seconds
FROM status_lookups l
JOIN commands USING (submission_id)
JOIN distinct_polls p ON batch_id = asked_id AND observed_at < invoked_at
WHERE is_terminal AND l.state NOT IN ('FINISHED', 'ERROR', 'CANCELED')
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY observed_at, seq) = 1
