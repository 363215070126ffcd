WITH wanted (key, fallback) AS (
    VALUES ('spark.executor.instances', '2'), ('spark.executor.cores', '1'),
           ('spark.driver.cores', '1'), ('spark.executor.memory', '1g'),
           ('spark.driver.memory', '1g')
), texts AS (
    SELECT submission_id, key, coalesce(value, fallback) AS text
    FROM (SELECT submission_id, key, fallback FROM valid_submissions, wanted)
    LEFT JOIN effective_conf USING (submission_id, key)
), sizes AS (
    SELECT submission_id, key,
           CASE WHEN regexp_full_match(text, '[0-9]{1,6}')
                  OR key LIKE '%memory' AND regexp_full_match(text, '[0-9]{1,6}[mMgGtT][bB]?')
                THEN regexp_extract(text, '[0-9]+')::BIGINT
                     * CASE WHEN text ILIKE '%t%' THEN 1048576 WHEN text ILIKE '%g%' THEN 1024
                         ELSE 1 END
           END AS size
    FROM texts
)
SELECT submission_id,
       min(size) FILTER (key = 'spark.executor.instances') AS executors,
       min(size) FILTER (key = 'spark.executor.cores') AS executor_cores,
       min(size) FILTER (key = 'spark.driver.cores') AS driver_cores,
       min(size) FILTER (key = 'spark.executor.memory') AS executor_mib,
       min(size) FILTER (key = 'spark.driver.memory') AS driver_mib,
       executors * executor_cores + driver_cores AS total_cores,
       executors * executor_mib + driver_mib AS total_mib,
       coalesce(list(key ORDER BY key) FILTER (size IS NULL), []) AS bad_keys
FROM sizes GROUP BY submission_id
