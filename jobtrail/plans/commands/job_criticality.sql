WITH RECURSIVE names AS (
    SELECT name,
           (SELECT count(*) FROM job_feeds WHERE consumer = name) AS suppliers,
           (SELECT count(*) FROM job_feeds WHERE supplier = name) AS consumers,
           count(*) OVER () AS n
    FROM latest_submissions
), shares AS (
    SELECT name, supplier AS receiver, 1 / suppliers AS share, n
    FROM names JOIN job_feeds ON consumer = name
    UNION ALL
    SELECT a.name, b.name, if(a.suppliers = 0, 1 / a.n, 0), a.n
    FROM names a JOIN names b ON a.suppliers = 0 OR a.name = b.name
), scores AS (
    SELECT name, 1 / n AS score, 0 AS step FROM names
    UNION ALL
    SELECT receiver, 0.15 / n + 0.85 * sum(score * share), step + 1
    FROM scores JOIN shares USING (name) WHERE step < 20
    GROUP BY receiver, n, step
)
SELECT name, suppliers, consumers, score FROM names JOIN scores USING (name) WHERE step = 20
