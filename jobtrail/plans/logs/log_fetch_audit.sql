WITH numbers AS (
    SELECT batch_id, count(*) AS numbered, count(*) FILTER (versions > 1) AS disputed
    FROM (SELECT batch_id, line_no, count(DISTINCT [line]) AS versions FROM fetched_lines
          GROUP BY ALL)
    GROUP BY batch_id
)
SELECT batch_id, count(*) AS pages, count(*) FILTER (kind = 'fetch_error') AS failed,
       count(*) FILTER (kind = 'malformed') AS malformed,
       count(*) FILTER (kind = 'ok' AND len(p.lines) = 0) AS empty,
       count(*) FILTER (row_count != len(p.lines)) AS miscounted,
       coalesce(min(numbered), 0) AS lines,
       (sum(len(p.lines)) - coalesce(min(numbered), 0))::BIGINT AS refetched,
       coalesce(min(disputed), 0) AS conflicts
FROM decoded_pages p LEFT JOIN numbers USING (batch_id) GROUP BY batch_id
