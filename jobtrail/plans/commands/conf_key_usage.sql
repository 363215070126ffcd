SELECT key, count(*) AS submissions, count(DISTINCT login) AS logins,
       count(DISTINCT value) AS distinct_values,
       first(value ORDER BY uses DESC, value) AS top_value, max(uses) / count(*) AS top_share
FROM (
    SELECT key, value, login, count(*) OVER (PARTITION BY key, value) AS uses
    FROM user_conf JOIN valid_submissions USING (submission_id)
) GROUP BY key
