SELECT * EXCLUDE (content), strlen(content) AS bytes, sha256(content) AS sha256 FROM (
    SELECT batch_id, line_no // 1000 AS block, min(line_no) AS first_line_no,
           max(line_no) AS last_line_no, count(*) AS lines,
           string_agg(coalesce(line, 'null') || chr(10), '' ORDER BY line_no) AS content
    FROM assemble_logs GROUP BY ALL
)
