SELECT submission_id, key, e.value, origin, list(a.value ORDER BY pos) AS lost_values
FROM effective_conf e JOIN conf_assignments a USING (submission_id, key)
WHERE a.value != e.value
GROUP BY ALL
