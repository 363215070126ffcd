SELECT signature, count(*) AS jobs, count(DISTINCT job_user) AS users, min(ended_at) AS first_seen,
       max(ended_at) AS last_seen,
       first(batch_id ORDER BY ended_at DESC, batch_id) AS example_batch_id
FROM signed_failures GROUP BY signature
