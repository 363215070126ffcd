WITH gaps AS (
    SELECT login, invoked_at, action,
           invoked_at > lag(invoked_at) OVER (PARTITION BY login ORDER BY invoked_at)
                        + INTERVAL 30 MINUTES AS opens
    FROM judged_commands WHERE login IS NOT NULL
)
SELECT login, min(invoked_at) AS started_at, max(invoked_at) AS ended_at, count(*) AS commands,
       count(*) FILTER (action = 'submit') AS submits,
       count(*) FILTER (action = 'reject') AS rejects,
       count(*) FILTER (action = 'status') AS lookups, count(*) FILTER (action = 'kill') AS kills
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY login ORDER BY invoked_at) AS n
      FROM gaps)
GROUP BY login, n
