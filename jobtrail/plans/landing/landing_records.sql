-- Every landing line with its verdict and the values of its members.
WITH documents AS (
    SELECT line_id, feed, if(json_valid(line), line, NULL)::JSON AS doc FROM landing_lines
), declared (feed, member, kind, required) AS (
    VALUES ('commands', 'submission_id', 'bigint', true), ('commands', 'argv', 'list', false),
           ('commands', 'invoked_at', 'time', true), ('commands', 'login', 'text', false),
           ('commands', 'host_id', 'bigint', false),
           ('status_polls', 'batch_id', 'text', true), ('status_polls', 'seq', 'bigint', true),
           ('status_polls', 'observed_at', 'time', true),
           ('status_polls', 'http_status', 'int', false),
           ('status_polls', 'body', 'text', false),
           ('log_pages', 'batch_id', 'text', true), ('log_pages', 'fetch_seq', 'bigint', true),
           ('log_pages', 'observed_at', 'time', true), ('log_pages', 'from_offset', 'bigint', true),
           ('log_pages', 'http_status', 'int', false), ('log_pages', 'body', 'text', false)
), members AS (
    SELECT *, json_type(doc, member) AS found, doc ->> member AS text,
           text IS NULL OR CASE kind
               WHEN 'text' THEN found = 'VARCHAR'
               WHEN 'int' THEN found LIKE '%BIGINT' AND try_cast(text AS INT) IS NOT NULL
               WHEN 'bigint' THEN found LIKE '%BIGINT' AND try_cast(text AS BIGINT) IS NOT NULL
               WHEN 'list' THEN found = 'ARRAY'
                   AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.argv[*]'))
               ELSE regexp_full_match(text, '[\d-]{10}T[\d:]{8}(\.\d{1,6})?(Z|[+-][\d:]+)')
                   AND try_cast(text AS TIMESTAMPTZ) IS NOT NULL END AS fits
    FROM documents JOIN declared USING (feed)
), verdicts AS (
    SELECT line_id,
           CASE WHEN bool_or(json_type(doc) IS DISTINCT FROM 'OBJECT' OR NOT fits) THEN 'MALFORMED'
                WHEN bool_or(required AND text IS NULL) THEN 'MISSING_FIELD'
                WHEN bool_or(member IN ('seq', 'fetch_seq', 'from_offset')
                             AND try_cast(text AS BIGINT) < 0) THEN 'NEGATIVE'
                ELSE 'LOADED' END AS verdict
    FROM members GROUP BY line_id
)
SELECT line_id, feed, coalesce(verdict, 'UNKNOWN_FEED') AS verdict,
       (good ->> 'submission_id')::BIGINT AS submission_id, (good -> 'argv')::VARCHAR[] AS argv,
       good ->> 'login' AS login, (good ->> 'host_id')::BIGINT AS host_id,
       good ->> 'batch_id' AS batch_id,
       (good ->> if(feed = 'log_pages', 'fetch_seq', 'seq'))::BIGINT AS seq,
       (good ->> 'from_offset')::BIGINT AS from_offset,
       (good ->> if(feed = 'commands', 'invoked_at', 'observed_at'))::TIMESTAMPTZ AS event_time,
       (good ->> 'http_status')::INT AS http_status, good ->> 'body' AS body
FROM (SELECT *, if(verdict = 'LOADED', doc, NULL) AS good
      FROM documents LEFT JOIN verdicts USING (line_id))
