WITH RECURSIVE jobs AS (
    SELECT batch_id, o.name, args, o.invoked_at, outcome, ended_at
    FROM job_origins o JOIN job_runs USING (batch_id) JOIN parse_submissions USING (submission_id)
), parents AS (
    SELECT j.batch_id, j.outcome,
           first(p.batch_id ORDER BY p.ended_at DESC, p.batch_id) AS parent_id
    FROM jobs j
    LEFT JOIN (SELECT * FROM jobs WHERE outcome = 'FAILED') p
           ON p.name = j.name AND p.args = j.args AND p.invoked_at < j.invoked_at
          AND p.ended_at <= j.invoked_at AND p.ended_at >= j.invoked_at - INTERVAL 1 HOUR
    GROUP BY ALL
), chains AS (
    SELECT *, batch_id AS root_id, 1 AS attempt FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT p.*, root_id, attempt + 1 FROM parents p JOIN chains c ON p.parent_id = c.batch_id
)
SELECT batch_id, parent_id, root_id, attempt, count(*) OVER chain AS chain_jobs,
       bool_or(outcome = 'SUCCEEDED') OVER chain AS chain_succeeded
FROM chains WINDOW chain AS (PARTITION BY root_id)
