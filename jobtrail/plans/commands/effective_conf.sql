SELECT submission_id, key, value, origin FROM (
    SELECT submission_id, 'spark.kubernetes.driver.label.submitted-by' AS key,
           'spark-submit' AS value, 'default' AS origin, 1 AS layer
    FROM valid_submissions
    UNION ALL
    SELECT submission_id, key, value, 'user', 2
    FROM user_conf JOIN valid_submissions USING (submission_id)
    UNION ALL
    SELECT submission_id, 'spark.submit.deployMode', 'cluster', 'forced', 3 FROM valid_submissions
    UNION ALL
    SELECT submission_id, 'hive.server2.proxy.user', proxy_user, 'forced', 3
    FROM valid_submissions WHERE proxy_user != ''
) QUALIFY layer = max(layer) OVER (PARTITION BY submission_id, key)
