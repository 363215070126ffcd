-- The settings and dependencies of each command, as a set of texts.
SELECT submission_id, 'conf:' || key || '=' || value AS trait FROM user_conf
UNION
SELECT submission_id, kind || ':' || item FROM explode_dependencies
