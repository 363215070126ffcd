-- The poll at which the client stops following each job.
SELECT * FROM (
    SELECT *, count(*) FILTER (kind = 'fetch_error')
                  OVER (PARTITION BY batch_id ORDER BY seq ROWS 4 PRECEDING) AS recent_errors
    FROM distinct_polls WHERE seq > 0
)
WHERE is_terminal OR kind = 'malformed' OR recent_errors = 5
QUALIFY seq = min(seq) OVER (PARTITION BY batch_id)
