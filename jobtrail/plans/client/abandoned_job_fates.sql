WITH evidence AS (
    SELECT * FROM (
        SELECT batch_id, state, 'poll' AS source, observed_at, seq AS number FROM distinct_polls
        UNION ALL
        SELECT asked_id, l.state, 'lookup', observed_at, submission_id
        FROM status_lookups l JOIN decoded_answers USING (submission_id)
    )
    WHERE state IN ('FINISHED', 'ERROR', 'CANCELED')
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY observed_at, source DESC, number) = 1
)
SELECT batch_id, outcome, state AS real_state, source, observed_at AS seen_at,
       (SELECT count(*) FROM status_lookups WHERE asked_id = o.batch_id) AS lookups
FROM job_outcomes o LEFT JOIN evidence USING (batch_id)
WHERE outcome IN ('LOST_CONTACT', 'BAD_RESPONSE', 'OPEN')
