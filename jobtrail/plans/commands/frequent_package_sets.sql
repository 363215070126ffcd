WITH RECURSIVE baskets AS (
    SELECT DISTINCT submission_id,
           split_part(item, ':', 1) || ':' || split_part(item, ':', 2) AS package
    FROM explode_dependencies JOIN valid_submissions USING (submission_id)
    WHERE kind = 'packages' AND regexp_full_match(item, '[^:]+:[^:]+:[^:]+')
), common AS (
    SELECT *, (SELECT count(DISTINCT submission_id) FROM baskets) AS n
    FROM baskets QUALIFY 50 * count(*) OVER (PARTITION BY package) >= n
), subsets AS (
    SELECT submission_id, [package] AS packages, n FROM common
    UNION ALL
    SELECT submission_id, packages || [package], common.n
    FROM subsets JOIN common USING (submission_id) WHERE package > packages[-1]
)
SELECT packages, len(packages)::INT AS size, count(*) AS submissions, count(*) / n AS support
FROM subsets WHERE len(packages) > 1
GROUP BY packages, n HAVING count(*) >= 2 AND 50 * count(*) >= n
