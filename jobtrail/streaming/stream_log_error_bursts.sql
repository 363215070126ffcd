SELECT batch_id, date_trunc('minute', logged_at) AS minute, count(DISTINCT line_no) AS errors,
       min(line_no) AS first_line_no
FROM fetched_lines JOIN head_lines USING (line) WHERE level IN ('ERROR', 'FATAL')
GROUP BY batch_id, minute HAVING errors >= 3
