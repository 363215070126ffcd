SELECT *, regexp_replace(line, '[^ ]*[0-9][^ ]*', '<*>', 'g') AS template
FROM assemble_logs WHERE line IS NOT NULL
