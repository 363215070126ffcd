SELECT * FROM (
    SELECT batch_id, seq, 'transition' AS event, from_state, to_state,
           NULL AS outcome, NULL AS exit_code
    FROM state_transitions
    UNION ALL
    SELECT batch_id, stop_seq, 'outcome', NULL, NULL, outcome, exit_code FROM job_outcomes
) SEMI JOIN (
    SELECT batch_id, seq FROM distinct_polls
    QUALIFY seq + 1 = row_number() OVER (PARTITION BY batch_id ORDER BY seq)
) USING (batch_id, seq)
