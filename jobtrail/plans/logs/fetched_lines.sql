-- Every line of every usable page.
SELECT batch_id, from_offset + generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line,
       fetch_seq, observed_at
FROM decoded_pages
