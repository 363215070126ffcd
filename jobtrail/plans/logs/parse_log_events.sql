SELECT batch_id, first_line_no, count(*) AS lines, min(logged_at) AS logged_at, min(level) AS level,
       min(logger) AS logger, min(message) AS message,
       string_agg(coalesce(line, ''), chr(10) ORDER BY line_no) FILTER (level IS NULL) AS detail
FROM (
    SELECT *, max(line_no) FILTER (level IS NOT NULL OR line_no = 0 OR missing_before > 0)
                  OVER (PARTITION BY batch_id ORDER BY line_no) AS first_line_no
    FROM assemble_logs LEFT JOIN head_lines USING (line)
) GROUP BY batch_id, first_line_no
