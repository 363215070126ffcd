WITH polls AS (
    SELECT record_id AS batch_id, seq, http_status // 100 IS DISTINCT FROM 2 AS failed,
           if(json_valid(body), body, NULL)::JSON AS doc
    FROM merge_landing_records WHERE feed = 'status_polls'
), judged AS (
    SELECT batch_id, seq,
           CASE WHEN count(*) FILTER (failed)
                         OVER (PARTITION BY batch_id ORDER BY seq ROWS 4 PRECEDING) = 5
                    THEN 'LOST_CONTACT'
                WHEN failed THEN NULL
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' OR NOT list_bool_and([
                        coalesce(json_type(doc, member), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
                        FOR member IN ['appStartTime', 'createTime', 'endTime']])
                    THEN 'BAD_RESPONSE'
                WHEN (doc ->> 'state') = 'FINISHED' THEN 'SUCCEEDED'
                WHEN (doc ->> 'state') = 'ERROR' THEN 'FAILED'
                WHEN (doc ->> 'state') = 'CANCELED' THEN 'CANCELED' END AS ending
    FROM polls WHERE seq > 0
), refreshed AS (
    SELECT batch_id, coalesce(arg_min(ending, seq), 'OPEN') AS outcome,
           min(seq) FILTER (ending IS NOT NULL) AS stop_seq
    FROM (SELECT DISTINCT batch_id FROM polls) LEFT JOIN judged USING (batch_id) GROUP BY batch_id
)
SELECT batch_id, r.outcome,
       CASE r.outcome WHEN 'OPEN' THEN NULL WHEN 'SUCCEEDED' THEN 0 ELSE 1 END AS exit_code,
       r.stop_seq, o.outcome AS previous_outcome,
       CASE WHEN o.outcome IS NULL THEN 'inserted'
            WHEN r.outcome = o.outcome AND r.stop_seq IS NOT DISTINCT FROM o.stop_seq
                THEN 'unchanged'
            ELSE 'updated' END AS change
FROM refreshed r LEFT JOIN job_outcomes o USING (batch_id)
