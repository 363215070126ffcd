WITH pairs AS (
    SELECT f.batch_id, last(g.batch_id ORDER BY g.submitted_at, g.batch_id) AS good_batch_id
    FROM job_runs f JOIN job_runs g ON g.job_name = f.job_name AND g.submitted_at < f.submitted_at
    WHERE f.outcome = 'FAILED' AND g.outcome = 'SUCCEEDED' AND f.job_name != ''
    GROUP BY f.batch_id
)
SELECT batch_id, template, good_batch_id, count(*) AS lines, min(line_no) AS first_line_no,
       arg_min(line, line_no) AS example
FROM pairs JOIN templated_lines t USING (batch_id)
WHERE NOT EXISTS (
    SELECT 1 FROM templated_lines g WHERE g.batch_id = good_batch_id AND g.template = t.template)
GROUP BY ALL
