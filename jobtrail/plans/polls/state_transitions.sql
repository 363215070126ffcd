SELECT batch_id, seq, lag(state) OVER (PARTITION BY batch_id ORDER BY seq) AS from_state,
       state AS to_state
FROM followed_polls WHERE state IS NOT NULL
QUALIFY seq > 0 AND from_state IS DISTINCT FROM to_state
