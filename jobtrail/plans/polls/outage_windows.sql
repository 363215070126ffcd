WITH polls AS (
    SELECT batch_id, date_trunc('minute', p.observed_at) AS minute,
           p.kind = 'fetch_error' AS failed,
           s.kind = 'fetch_error' AS gave_up
    FROM distinct_polls p LEFT JOIN stop_rows s USING (batch_id, seq) WHERE seq > 0
), bad AS (
    SELECT minute, epoch(minute) / 60 - row_number() OVER (ORDER BY minute) AS outage
    FROM polls GROUP BY minute
    HAVING 2 * count(*) FILTER (failed) >= count(*)
        AND count(DISTINCT batch_id) FILTER (failed) >= 2
)
SELECT min(minute) AS window_start, max(minute) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS polls, count(*) FILTER (failed) AS failed_polls,
       count(DISTINCT batch_id) FILTER (failed) AS jobs_hit, count(*) FILTER (gave_up) AS jobs_lost
FROM polls JOIN bad USING (minute) GROUP BY outage
