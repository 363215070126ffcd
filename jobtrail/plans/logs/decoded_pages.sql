-- Each log page once, with its kind, its lines and its claimed count.
SELECT batch_id, fetch_seq, observed_at, from_offset,
       CASE WHEN http_status // 100 IS DISTINCT FROM 2 THEN 'fetch_error'
            WHEN json_type(doc) = 'OBJECT'
             AND coalesce(json_type(doc, 'logRowSet'), 'NULL') IN ('ARRAY', 'NULL')
             AND ((doc ->> 'rowCount') IS NULL OR json_type(doc, 'rowCount') LIKE '%BIGINT'
                  AND try_cast(doc ->> 'rowCount' AS INT) IS NOT NULL) THEN 'ok'
            ELSE 'malformed' END AS kind,
       if(kind = 'ok', doc ->> '$.logRowSet[*]', []) AS lines,
       if(kind = 'ok', try_cast(doc ->> 'rowCount' AS INT), NULL) AS row_count
FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL)::JSON AS doc FROM log_pages)
