SELECT submission_id, kind,
       (row_number() OVER (PARTITION BY submission_id, kind ORDER BY token_pos, part) - 1)::INT
           AS pos,
       item
FROM (
    SELECT submission_id, replace(token[3:], '-', '_') AS kind, pos AS token_pos,
           generate_subscripts(split(value, ','), 1) AS part,
           regexp_replace(unnest(split(value, ',')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS item
    FROM command_tokens
    WHERE token IN ('--jars', '--packages', '--repositories', '--py-files', '--files', '--archives')
) WHERE item != ''
