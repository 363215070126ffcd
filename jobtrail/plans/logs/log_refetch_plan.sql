SELECT batch_id, from_offset, least(100, line_no - from_offset)::INT AS size, 'hole' AS reason
FROM (SELECT *, unnest(range(line_no - missing_before, line_no, 100)) AS from_offset
      FROM assemble_logs)
UNION ALL
SELECT batch_id,
       (SELECT coalesce(max(line_no) + 1, 0) FROM assemble_logs l WHERE l.batch_id = p.batch_id),
       100, 'tail'
FROM (SELECT * FROM decoded_pages QUALIFY fetch_seq = max(fetch_seq) OVER (PARTITION BY batch_id)) p
WHERE kind != 'ok' OR len(lines) = 100
