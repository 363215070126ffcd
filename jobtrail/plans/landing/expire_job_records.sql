WITH stored AS (
    SELECT feed, submission_id::VARCHAR AS record_id, seen_at, nullif(batch_id, '') AS job
    FROM (SELECT 'commands' AS feed, submission_id, invoked_at AS seen_at FROM commands
          UNION ALL SELECT 'command_responses', submission_id, observed_at FROM command_responses)
    LEFT JOIN call_answers USING (submission_id)
    UNION ALL SELECT 'status_polls', batch_id, observed_at, batch_id FROM status_polls
    UNION ALL SELECT 'log_pages', batch_id, observed_at, batch_id FROM log_pages
    UNION ALL SELECT 'executor_usage', batch_id, observed_at, batch_id FROM executor_usage
), timed AS (
    SELECT *, max(seen_at) OVER (PARTITION BY job, if(job IS NULL, record_id, '')) AS latest_at
    FROM stored
)
SELECT feed, record_id, count(*) AS row_count, latest_at,
       CASE WHEN latest_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' THEN 'recent'
            WHEN outcome IN ('OPEN', 'LOST_CONTACT', 'BAD_RESPONSE') THEN 'held'
            ELSE 'archived' END AS fate
FROM timed LEFT JOIN job_outcomes ON job = batch_id
GROUP BY ALL
