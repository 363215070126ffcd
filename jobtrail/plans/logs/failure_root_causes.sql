WITH exceptions AS (
    SELECT batch_id, line_no, count(*) OVER job AS n, part FROM (
        SELECT *, regexp_extract(
            line, '(?s)^(?:Caused by: )?([A-Za-z0-9_$.]*(?:Exception|Error))(: .*)?$',
            ['class', 'rest']) AS part
        FROM assemble_logs
    ) WHERE part.class != ''
    WINDOW job AS (PARTITION BY batch_id) QUALIFY line_no = max(line_no) OVER job
)
SELECT batch_id, coalesce(n, 0) AS exception_lines, line_no, part.class AS exception_class,
       nullif(part.rest, '')[3:] AS message
FROM job_outcomes LEFT JOIN exceptions USING (batch_id) WHERE outcome = 'FAILED'
