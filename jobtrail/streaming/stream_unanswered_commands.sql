SELECT submission_id, action, invoked_at, if(timely, 'no_answer', 'no_record') AS reason FROM (
    SELECT *, coalesce(observed_at BETWEEN invoked_at AND invoked_at + INTERVAL 60 SECONDS, false)
               AS timely
    FROM judged_commands LEFT JOIN decoded_answers USING (submission_id)
) WHERE action IN ('submit', 'status', 'kill') AND NOT (timely AND http_status IS NOT NULL)
