WITH sets AS (
    SELECT submission_id, list(trait ORDER BY trait) AS traits FROM (
        SELECT * FROM command_traits
        UNION SELECT submission_id, 'resource:' || resource FROM valid_submissions
        UNION SELECT submission_id, 'class:' || class_name FROM valid_submissions
        WHERE class_name != ''
    ) GROUP BY submission_id
), runs AS (
    SELECT batch_id, name, outcome, traits, lag(outcome) OVER history AS outcome_before,
           lag(batch_id) OVER history AS good_batch_id, lag(traits) OVER history AS good_traits
    FROM job_origins JOIN job_outcomes USING (batch_id) JOIN sets USING (submission_id)
    WHERE name IS NOT NULL AND outcome IN ('SUCCEEDED', 'FAILED')
    WINDOW history AS (PARTITION BY name ORDER BY invoked_at, submission_id)
)
SELECT batch_id, name, good_batch_id,
       [t FOR t IN traits IF NOT list_contains(good_traits, t)] AS added,
       [t FOR t IN good_traits IF NOT list_contains(traits, t)] AS removed
FROM runs WHERE outcome = 'FAILED' AND outcome_before = 'SUCCEEDED'
