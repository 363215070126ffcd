-- Every step of reading a command line: a token, the next one, and whether it takes that one.
WITH RECURSIVE tokens AS (
    SELECT submission_id, unnest(argv) AS token, generate_subscripts(argv, 1) AS pos
    FROM (SELECT submission_id, [t FOR t IN argv IF t IS NOT NULL] AS argv FROM commands)
), labelled AS (
    SELECT *,
           lead(token) OVER (PARTITION BY submission_id ORDER BY pos) AS next,
           CASE WHEN token IN (
                    '--name', '--class', '-c', '--status', '--kill', '--proxy-user',
                    '--deploy-mode', '--jars', '--packages', '--repositories', '--py-files',
                    '--files', '--archives', '--conf', '--properties-file', '--driver-memory',
                    '--executor-memory', '--executor-cores', '--num-executors',
                    '--total-executor-cores', '--driver-class-path', '--driver-java-options',
                    '--driver-library-path', '--driver-cores', '--queue') THEN 'option'
                WHEN starts_with(token, '--') THEN 'unknown'
                ELSE 'word' END AS role
    FROM tokens
), steps AS (
    SELECT *,
           next IS NOT NULL AND (role = 'option' OR role = 'unknown' AND next NOT LIKE '-%')
               AS takes
    FROM labelled
), visited AS (
    SELECT * FROM steps WHERE pos = 1
    UNION ALL
    SELECT s.* FROM visited v
    JOIN steps s ON s.submission_id = v.submission_id AND s.pos = v.pos + 1 + v.takes::INT
)
SELECT submission_id, pos, role, token, if(takes, next, NULL) AS value FROM visited
