-- Every failed job with the signature of its diagnostic.
SELECT r.*, regexp_replace(
    split_part(regexp_replace(diagnostic, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(10), 1),
    '[^ ]*[0-9][^ ]*', '<*>', 'g') AS signature
FROM job_runs r JOIN job_outcomes USING (batch_id) WHERE r.outcome = 'FAILED'
