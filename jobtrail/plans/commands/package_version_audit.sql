WITH asked AS (
    SELECT DISTINCT submission_id, invoked_at,
           split_part(item, ':', 1) || ':' || split_part(item, ':', 2) AS package,
           split_part(item, ':', 3) AS version, split(version, '.')::INT[] AS numbers
    FROM explode_dependencies JOIN valid_submissions USING (submission_id)
    WHERE kind = 'packages' AND regexp_full_match(item, '[^:]+:[^:]+:[0-9]{1,9}(\.[0-9]{1,9})*')
), known AS (
    SELECT *, max({numbers: numbers, text: version})
               OVER (PARTITION BY package ORDER BY invoked_at) AS top
    FROM asked
)
SELECT submission_id, package, list(version ORDER BY numbers, version) AS versions,
       min(top.text) AS newest_known, count(*) > 1 AS conflict,
       bool_and(version != top.text) AS outdated
FROM known GROUP BY submission_id, package HAVING conflict OR outdated
