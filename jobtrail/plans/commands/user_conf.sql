-- The value that each command line ends up giving each key.
SELECT submission_id, key, arg_max(value, pos) AS value FROM conf_assignments GROUP BY ALL
