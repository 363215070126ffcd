WITH pairs AS (
    SELECT submission_id, name,
           lag(submission_id) OVER (PARTITION BY name ORDER BY invoked_at, submission_id)
               AS previous_id
    FROM valid_submissions WHERE name != '' QUALIFY previous_id IS NOT NULL
), earlier AS (
    SELECT p.*, key, value AS old_value
    FROM pairs p JOIN effective_conf e ON e.submission_id = p.previous_id
), later AS (
    SELECT p.*, key, value AS new_value FROM pairs p JOIN effective_conf USING (submission_id)
)
SELECT submission_id, key, name, previous_id,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       old_value, new_value
FROM earlier FULL JOIN later USING (submission_id, name, previous_id, key)
WHERE old_value IS DISTINCT FROM new_value
