-- Every text that is a head line, taken apart.
SELECT line, try_strptime(head.time, '%Y-%m-%d %H:%M:%S.%g') AT TIME ZONE 'UTC' AS logged_at,
       head.level, head.logger, head.message
FROM (
    SELECT DISTINCT line, regexp_extract(
        line,
        '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}) '
            || '(TRACE|DEBUG|INFO|WARN|ERROR|FATAL) ([^ :]+): (.*)',
        ['time', 'level', 'logger', 'message']) AS head
    FROM fetched_lines
) WHERE logged_at IS NOT NULL
