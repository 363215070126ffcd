WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY seq) - row_number() OVER (
                  PARTITION BY batch_id, state, app_state, app_id, server_instance ORDER BY seq)
                      AS run
    FROM distinct_polls WHERE state IS NOT NULL
), runs AS (
    SELECT batch_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS polls,
           state, app_state, app_id, server_instance, arg_min(observed_at, seq) AS valid_from
    FROM numbered GROUP BY batch_id, state, app_state, app_id, server_instance, run
)
SELECT *, lead(valid_from) OVER (PARTITION BY batch_id ORDER BY first_seq) AS valid_to,
       if(valid_to < valid_from, 0, (epoch_us(valid_to) - epoch_us(valid_from)) / 1e6) AS seconds
FROM runs
