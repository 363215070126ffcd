-- The latest valid submission of each job name.
SELECT * FROM valid_submissions WHERE name != ''
QUALIFY row_number() OVER (PARTITION BY name ORDER BY invoked_at DESC, submission_id DESC) = 1
