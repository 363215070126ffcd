-- Each job's polls up to and including its stop row.
SELECT p.* FROM distinct_polls p LEFT JOIN stop_rows s USING (batch_id)
WHERE s.seq IS NULL OR p.seq <= s.seq
