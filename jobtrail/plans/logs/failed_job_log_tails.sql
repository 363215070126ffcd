SELECT batch_id, line_no, outcome,
       (row_number() OVER (PARTITION BY batch_id ORDER BY line_no DESC))::INT AS from_end, line
FROM assemble_logs JOIN job_outcomes USING (batch_id) WHERE exit_code = 1 QUALIFY from_end <= 20
