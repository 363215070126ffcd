WITH RECURSIVE uses AS (
    SELECT name, item FROM latest_submissions JOIN explode_dependencies USING (submission_id)
    WHERE kind IN ('jars', 'py_files', 'files', 'archives')
), links AS (
    SELECT DISTINCT a.name AS here, b.name AS there FROM uses a JOIN uses b USING (item)
), reached AS (
    SELECT name, name AS here FROM latest_submissions
    UNION
    SELECT name, there FROM reached JOIN links USING (here)
)
SELECT *, count(*) OVER (PARTITION BY cluster) AS cluster_size
FROM (SELECT name, min(here) AS cluster FROM reached GROUP BY name)
