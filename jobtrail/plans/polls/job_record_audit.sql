WITH polls AS (
    SELECT p.batch_id, p.seq, p.id, p.seq > s.seq AS is_after_stop,
           p.observed_at < lag(p.observed_at) OVER (PARTITION BY batch_id ORDER BY p.seq)
               AS is_reversal
    FROM distinct_polls p LEFT JOIN stop_rows s USING (batch_id)
), ids AS (
    SELECT batch_id FROM status_polls
    UNION SELECT batch_id FROM log_pages
    UNION SELECT batch_id FROM job_origins
), stored AS (
    SELECT batch_id, count(*) AS n FROM status_polls GROUP BY batch_id
)
SELECT batch_id, batch_id IN (SELECT batch_id FROM job_origins) AS has_origin,
       batch_id IN (SELECT batch_id FROM log_pages) AS has_pages,
       count(seq) AS polls, coalesce(min(n), 0) - count(seq) AS repeats,
       coalesce(max(seq) + 1, 0) - count(seq) AS missing_seqs,
       count(*) FILTER (is_reversal) AS clock_reversals,
       count(*) FILTER (id != batch_id) AS wrong_ids, count(*) FILTER (is_after_stop) AS after_stop
FROM ids LEFT JOIN polls USING (batch_id) LEFT JOIN stored USING (batch_id)
GROUP BY batch_id
