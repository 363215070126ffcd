SELECT * FROM fetched_lines QUALIFY fetch_seq = min(fetch_seq) OVER (PARTITION BY batch_id, line_no)
