WITH spans AS (
    SELECT hour, greatest(submitted_at, hour) AS enters,
           least(last_seen_at, hour + INTERVAL 1 HOUR) AS leaves
    FROM (
        SELECT *, unnest(range(to_timestamp(epoch_us(submitted_at) // 3600000000 * 3600),
                               last_seen_at, INTERVAL 1 HOUR)) AS hour
        FROM job_runs WHERE last_seen_at > submitted_at
    )
), loads AS (
    SELECT s.hour, instant, count(*) AS active
    FROM (SELECT DISTINCT hour, enters AS instant FROM spans) i
    JOIN spans s ON s.hour = i.hour AND enters <= instant AND instant < leaves
    GROUP BY ALL
)
SELECT hour, active AS peak_jobs, instant AS peak_at, job_seconds
FROM loads
JOIN (SELECT hour, sum(epoch_us(leaves) - epoch_us(enters)) / 1e6 AS job_seconds
      FROM spans GROUP BY hour) USING (hour)
QUALIFY row_number() OVER (PARTITION BY hour ORDER BY active DESC, instant) = 1
