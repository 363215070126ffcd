WITH shown AS (
    SELECT batch_id, line_no, line, coalesce(line ILIKE '%timeout%', false) AS is_match
    FROM assemble_logs
    QUALIFY bool_or(is_match) OVER (
        PARTITION BY batch_id ORDER BY line_no RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING)
)
SELECT * EXCLUDE (hunk), min(line_no) OVER (PARTITION BY batch_id, hunk) AS hunk_start
FROM (SELECT *, line_no - row_number() OVER (PARTITION BY batch_id ORDER BY line_no) AS hunk
      FROM shown)
