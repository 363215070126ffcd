SELECT submission_id, nullif(id, '') AS batch_id,
       CASE WHEN kind IS NULL THEN 'UNRECORDED' WHEN id != '' THEN coalesce(o.outcome, 'OPEN')
            ELSE 'SUBMIT_FAILED' END AS outcome,
       if(kind IS NULL OR id != '', o.exit_code, 1) AS exit_code,
       final_state, o.app_id, link_start || nullif(o.app_id, '') || '/1/' AS history_link,
       diagnostic,
       (SELECT count(*) FROM state_transitions t
             WHERE t.batch_id = nullif(id, '')) AS state_changes,
       (SELECT count(*) FROM assemble_logs l WHERE l.batch_id = nullif(id, '')) AS log_lines
FROM valid_submissions
LEFT JOIN decoded_answers USING (submission_id)
LEFT JOIN job_outcomes o ON o.batch_id = nullif(id, '')
LEFT JOIN host_addresses USING (host_id)
