SELECT term, batch_id, count(*) AS occurrences, count(DISTINCT line_no) AS lines,
       min(line_no) AS first_line_no, count(*) OVER (PARTITION BY term) AS term_jobs
FROM (SELECT *, lower(unnest(regexp_extract_all(line, '[A-Za-z]{3,}'))) AS term FROM assemble_logs)
GROUP BY term, batch_id
