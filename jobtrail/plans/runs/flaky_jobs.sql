WITH runs AS (
    SELECT job_name, outcome, ended_at, row_number() OVER history AS n,
           lag(outcome) OVER history AS outcome_before, lead(ended_at) OVER history AS next_end
    FROM job_runs WHERE job_name != '' AND outcome IN ('SUCCEEDED', 'FAILED')
    WINDOW history AS (PARTITION BY job_name ORDER BY submitted_at, batch_id)
), streaks AS (
    SELECT job_name, count(*) AS length,
           (epoch_us(last(next_end ORDER BY n)) - epoch_us(first(ended_at ORDER BY n))) / 1e6
               AS recovery
    FROM (SELECT *, n - row_number() OVER (PARTITION BY job_name ORDER BY n) AS streak
          FROM runs WHERE outcome = 'FAILED')
    GROUP BY job_name, streak
)
SELECT job_name, count(*) AS runs, count(*) FILTER (outcome = 'FAILED') AS failures,
       count(*) FILTER (outcome != outcome_before) AS flips,
       flips / nullif(count(*) - 1, 0) AS flip_rate,
       (SELECT coalesce(max(length), 0) FROM streaks s
             WHERE s.job_name = r.job_name) AS longest_streak,
       (SELECT avg(if(recovery < 0, 0, recovery)) FROM streaks s WHERE s.job_name = r.job_name)
           AS mean_recovery_seconds
FROM runs r GROUP BY job_name
