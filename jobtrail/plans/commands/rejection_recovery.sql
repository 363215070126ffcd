SELECT r.submission_id, r.login, r.reject_reason, f.submission_id AS fixed_by,
       (epoch_us(f.invoked_at) - epoch_us(r.invoked_at)) / 1e6 AS seconds_to_fix
FROM (SELECT * FROM judged_commands WHERE action = 'reject') r
LEFT JOIN valid_submissions f
       ON f.login = r.login AND f.invoked_at > r.invoked_at
      AND f.invoked_at <= r.invoked_at + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY r.submission_id ORDER BY f.invoked_at, f.submission_id) = 1
