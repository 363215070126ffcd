SELECT batch_id,
       row_number() OVER (
           PARTITION BY batch_id ORDER BY kind = 'outcome', shown_at, kind DESC, number) - 1 AS pos,
       kind, shown_at, text
FROM (
    SELECT batch_id, 'status' AS kind, observed_at AS shown_at, seq AS number,
           '[Status] ' || coalesce(from_state, 'null') || ' -> ' || to_state AS text
    FROM state_transitions JOIN distinct_polls USING (batch_id, seq)
    UNION ALL
    SELECT batch_id, 'log', observed_at, line_no, coalesce(line, 'null') FROM first_fetched_lines
    UNION ALL
    SELECT batch_id, 'outcome', observed_at, seq, outcome FROM job_outcomes
    JOIN stop_rows USING (batch_id)
)
