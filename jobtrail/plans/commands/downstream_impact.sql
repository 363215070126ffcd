WITH RECURSIVE levels AS (
    SELECT name, [name] AS frontier, [name] AS seen, 0 AS hops FROM latest_submissions
    UNION ALL
    SELECT name, list(DISTINCT consumer), seen || list(DISTINCT consumer), hops + 1
    FROM (SELECT name, seen, hops, unnest(frontier) AS supplier FROM levels)
    JOIN job_feeds USING (supplier)
    WHERE NOT list_contains(seen, consumer)
    GROUP BY name, seen, hops
)
SELECT name, unnest(frontier) AS downstream, hops FROM levels WHERE hops > 0
