SELECT batch_id, observed_at AS silent_since, lead(observed_at) OVER job AS resumed_at
FROM (SELECT batch_id, observed_at, bool_or(is_terminal) AS ended FROM distinct_polls GROUP BY ALL)
WINDOW job AS (PARTITION BY batch_id ORDER BY observed_at)
QUALIFY NOT bool_or(ended) OVER job
    AND coalesce(resumed_at, max(observed_at) OVER ()) > observed_at + INTERVAL 60 SECONDS
