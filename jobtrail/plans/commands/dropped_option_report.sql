SELECT split_part(token, '=', 1) AS option, count(*) AS occurrences,
       count(DISTINCT submission_id) AS commands, count(DISTINCT login) AS logins,
       count(DISTINCT submission_id) FILTER (
           reject_reason = 'MISSING_RESOURCE'
           AND regexp_matches(value, '\.jar$|\.py$|^local://|^oss://')) AS swallowed_resources,
       max(invoked_at) AS last_seen
FROM command_tokens JOIN judged_commands USING (submission_id)
WHERE role = 'unknown' AND action != 'help'
GROUP BY ALL
