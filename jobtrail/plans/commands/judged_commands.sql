-- Every command with its parsed fields, its action and the reason for a rejection.
SELECT *,
       CASE WHEN coalesce([t FOR t IN argv IF t IS NOT NULL], []) IN ([], ['--help'], ['-h'])
                THEN 'help'
            WHEN status_batch_id IS NOT NULL AND kill_batch_id IS NOT NULL THEN 'reject'
            WHEN status_batch_id IS NOT NULL THEN 'status'
            WHEN kill_batch_id IS NOT NULL THEN 'kill'
            WHEN resource IS NOT NULL AND (batch_type = 'PYSPARK' OR class_name != '') THEN 'submit'
            ELSE 'reject' END AS action,
       CASE WHEN action != 'reject' THEN NULL
            WHEN kill_batch_id IS NOT NULL THEN 'STATUS_AND_KILL'
            WHEN resource IS NULL THEN 'MISSING_RESOURCE'
            ELSE 'MISSING_CLASS' END AS reject_reason
FROM commands JOIN parse_submissions USING (submission_id)
