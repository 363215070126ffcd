WITH owned AS (
    SELECT batch_id, seq, kind, (observed_at AT TIME ZONE 'UTC')::DATE AS day,
           last_value(server_instance IGNORE NULLS) OVER (PARTITION BY batch_id ORDER BY seq)
               AS owner
    FROM distinct_polls
)
SELECT owner AS server_instance, day, count(*) AS polls,
       count(*) FILTER (kind = 'fetch_error') AS failed,
       count(*) FILTER (kind = 'malformed') AS malformed, count(DISTINCT batch_id) AS jobs,
       count(*) FILTER (owner != owner_before) AS takeovers,
       (failed + malformed) / polls AS error_rate
FROM (SELECT *, lag(owner) OVER (PARTITION BY batch_id ORDER BY seq) AS owner_before FROM owned)
GROUP BY owner, day
