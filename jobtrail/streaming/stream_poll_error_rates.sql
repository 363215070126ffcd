SELECT date_trunc('minute', observed_at) - to_minutes(age) AS window_start, count(*) AS polls,
       count(*) FILTER (kind = 'fetch_error') AS failed,
       count(*) FILTER (http_status IS NULL) AS unanswered,
       count(*) FILTER (kind = 'malformed') AS malformed, (failed + malformed) / polls AS error_rate
FROM (
    SELECT *, unnest(range(5)) AS age FROM distinct_polls
    JOIN (SELECT DISTINCT batch_id, seq, http_status FROM status_polls) USING (batch_id, seq)
    WHERE seq > 0
) GROUP BY window_start
