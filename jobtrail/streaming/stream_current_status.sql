SELECT batch_id, l.seq, l.state, l.app_id, p.seq AS last_seq, kind AS last_kind,
       observed_at AS last_seen_at
FROM distinct_polls p LEFT JOIN latest_status l USING (batch_id)
QUALIFY p.seq = max(p.seq) OVER (PARTITION BY batch_id)
