SELECT submission_id, key,
       if(regexp_matches(lower(key), 'password|secret|token|accesskey'), 'key', 'value')
           AS found_in,
       login, count(*) OVER same AS uses, count(DISTINCT login) OVER same AS logins,
       min(invoked_at) OVER same AS first_seen
FROM user_conf JOIN commands USING (submission_id)
WHERE value != '' AND (regexp_matches(lower(key), 'password|secret|token|accesskey')
                       OR regexp_matches(lower(value), '(password|secret|token|accesskey)='))
WINDOW same AS (PARTITION BY value)
