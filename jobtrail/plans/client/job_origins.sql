SELECT id AS batch_id, submission_id, login, invoked_at, nullif(name, '') AS name,
       nullif(value, '') AS queue
FROM valid_submissions
JOIN decoded_answers USING (submission_id)
LEFT JOIN (SELECT * FROM effective_conf WHERE key = 'spark.yarn.queue') USING (submission_id)
WHERE id != ''
QUALIFY submission_id = min(submission_id) OVER (PARTITION BY id)
