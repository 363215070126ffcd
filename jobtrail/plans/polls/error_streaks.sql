SELECT batch_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS length,
       count(*) >= 5 AS reached_limit
FROM (
    SELECT *, count(*) FILTER (kind != 'fetch_error') OVER (PARTITION BY batch_id ORDER BY seq)
               AS run
    FROM distinct_polls
) WHERE kind = 'fetch_error' GROUP BY batch_id, run
