-- The pairs of job names where one writes a path that the other reads.
WITH arguments AS (SELECT name, unnest(args) AS arg FROM latest_submissions)
SELECT DISTINCT w.name AS supplier, r.name AS consumer
FROM arguments w JOIN arguments r ON w.arg[8:] = r.arg[7:]
WHERE w.arg LIKE 'output=_%' AND r.arg LIKE 'input=_%' AND w.name != r.name
