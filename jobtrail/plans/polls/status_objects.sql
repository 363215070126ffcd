-- Every body that is a status object, with its members.
WITH documents AS (
    SELECT body, if(json_valid(body), body, NULL)::JSON AS doc
    FROM (SELECT body FROM status_polls UNION SELECT body FROM command_responses)
)
SELECT body, doc ->> 'id' AS id, doc ->> 'user' AS job_user, doc ->> 'batchType' AS batch_type,
       doc ->> 'name' AS name, doc ->> 'appId' AS app_id, doc ->> 'appUrl' AS app_url,
       doc ->> 'appState' AS app_state, doc ->> 'appDiagnostic' AS app_diagnostic,
       doc ->> 'kyuubiInstance' AS server_instance, doc ->> 'state' AS state,
       try_cast(doc ->> 'appStartTime' AS BIGINT) AS app_start_time,
       try_cast(doc ->> 'createTime' AS BIGINT) AS create_time,
       try_cast(doc ->> 'endTime' AS BIGINT) AS end_time
FROM documents
WHERE json_type(doc) = 'OBJECT' AND list_bool_and([
    (doc ->> member) IS NULL
    OR json_type(doc, member) LIKE '%BIGINT' AND try_cast(doc ->> member AS BIGINT) IS NOT NULL
    FOR member IN ['appStartTime', 'createTime', 'endTime']])
