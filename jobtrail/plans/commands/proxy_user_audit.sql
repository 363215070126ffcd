SELECT login, e.value AS run_as, count(*) AS submissions,
       count(*) FILTER (origin = 'user') AS via_conf,
       count(*) FILTER (origin = 'forced' AND u.value != e.value) AS overridden,
       count(DISTINCT host_id) AS hosts, min(invoked_at) AS first_seen, max(invoked_at) AS last_seen
FROM effective_conf e
JOIN commands USING (submission_id)
LEFT JOIN user_conf u USING (submission_id, key)
WHERE key = 'hive.server2.proxy.user' AND e.value != ''
GROUP BY ALL
