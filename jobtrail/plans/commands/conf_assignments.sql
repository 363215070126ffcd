-- Every setting that a command line gives, in order.
SELECT * FROM (
    SELECT submission_id, pos,
           CASE token
               WHEN '--conf' THEN if(strpos(value, '=') > 1, split_part(value, '=', 1), NULL)
               WHEN '--driver-memory' THEN 'spark.driver.memory'
               WHEN '--driver-cores' THEN 'spark.driver.cores'
               WHEN '--driver-class-path' THEN 'spark.driver.extraClassPath'
               WHEN '--driver-java-options' THEN 'spark.driver.extraJavaOptions'
               WHEN '--driver-library-path' THEN 'spark.driver.extraLibraryPath'
               WHEN '--executor-memory' THEN 'spark.executor.memory'
               WHEN '--executor-cores' THEN 'spark.executor.cores'
               WHEN '--num-executors' THEN 'spark.executor.instances'
               WHEN '--total-executor-cores' THEN 'spark.cores.max'
               WHEN '--queue' THEN 'spark.yarn.queue' END AS key,
           if(token = '--conf', substr(value, strpos(value, '=') + 1), value) AS value
    FROM command_tokens WHERE role = 'option' AND value IS NOT NULL
) WHERE key IS NOT NULL
