-- The members of each request, and a JSON text of them in which absent members are null.
SELECT submission_id, to_json(request)::VARCHAR AS request_json, request.* FROM (
    SELECT submission_id, {
        batch_type: batch_type, class_name: nullif(class_name, ''), resource: resource,
        proxy_user: nullif(proxy_user, ''), queue: nullif(queue, ''),
        name: coalesce(nullif(name, ''), 'spark-submit-job'), conf: settings,
        py_files: nullif(py_files, []), files: nullif(files, []), jars: nullif(jars, []),
        archives: nullif(archives, []), packages: nullif(packages, []),
        repositories: nullif(repositories, []), args: nullif(args, [])} AS request
    FROM valid_submissions
    JOIN (SELECT submission_id, list(key || '=' || value ORDER BY key) AS settings
          FROM effective_conf GROUP BY ALL) USING (submission_id)
)
