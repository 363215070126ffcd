WITH gaps AS (
    SELECT submission_id, invoked_at, login, document, lag(submission_id) OVER alike AS previous_id,
           (epoch_us(invoked_at) - epoch_us(lag(invoked_at) OVER alike)) / 1e6 AS gap_seconds
    FROM (SELECT submission_id, request_json AS document FROM request_documents)
    JOIN commands USING (submission_id)
    WINDOW alike AS (PARTITION BY login, document ORDER BY invoked_at, submission_id)
)
SELECT submission_id, previous_id,
       last_value(if(gap_seconds <= 600, NULL, submission_id) IGNORE NULLS)
           OVER (PARTITION BY login, document ORDER BY invoked_at, submission_id) AS first_id,
       gap_seconds
FROM gaps QUALIFY gap_seconds <= 600
