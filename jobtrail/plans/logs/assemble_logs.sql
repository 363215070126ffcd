SELECT batch_id, line_no, line,
       line_no - 1 - lag(line_no, 1, -1) OVER (PARTITION BY batch_id ORDER BY line_no)
           AS missing_before
FROM first_fetched_lines
