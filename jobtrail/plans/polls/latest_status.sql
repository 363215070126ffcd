SELECT batch_id, seq, state, app_id,
       'http://past.batch.invalid:18080/history/' || nullif(app_id, '') || '/1/' AS history_link,
       nullif(app_diagnostic, '') AS diagnostic
FROM distinct_polls WHERE kind = 'ok'
QUALIFY seq = max(seq) OVER (PARTITION BY batch_id)
