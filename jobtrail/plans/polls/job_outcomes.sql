SELECT batch_id,
       CASE WHEN kind IS NULL THEN 'OPEN' WHEN kind = 'fetch_error' THEN 'LOST_CONTACT'
            WHEN kind = 'malformed' THEN 'BAD_RESPONSE' WHEN state = 'FINISHED' THEN 'SUCCEEDED'
            WHEN state = 'ERROR' THEN 'FAILED' ELSE 'CANCELED' END AS outcome,
       CASE outcome WHEN 'OPEN' THEN NULL WHEN 'SUCCEEDED' THEN 0 ELSE 1 END AS exit_code,
       seq AS stop_seq, state AS final_state, app_id,
       'http://past.batch.invalid:18080/history/' || nullif(app_id, '') || '/1/' AS history_link,
       if(regexp_matches(app_diagnostic, '[^\x00-\x20]'), app_diagnostic, NULL) AS diagnostic
FROM (SELECT DISTINCT batch_id FROM status_polls) LEFT JOIN stop_rows USING (batch_id)
