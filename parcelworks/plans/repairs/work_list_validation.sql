WITH lines AS (
    SELECT *, CASE kind WHEN 'ids' THEN 1 WHEN 'backfill' THEN 4 ELSE 2 END AS needed,
        string_split(line, ',')[:needed] AS fields
    FROM input_lines
    WHERE kind IN ('ids', 'backfill', 'replay')
)
SELECT line_id, kind, file_name,
    CASE
        WHEN regexp_full_match(line, ' *') THEN 'blank'
        WHEN fields[1] IN ('tracking_id', 'sr_id') THEN 'header'
        WHEN len(fields) < needed THEN 'too_few_fields'
        WHEN list_contains(fields, '') THEN 'empty_field'
        WHEN list_bool_or([starts_with(field, ' ') OR ends_with(field, ' ') FOR field IN fields]) THEN 'padded'
        WHEN kind <> 'ids' AND NOT regexp_full_match(fields[if(kind = 'replay', 1, 2)], '[0-9]{1,18}')
            THEN 'bad_request_id'
        WHEN line_id > min(line_id) OVER (PARTITION BY kind, fields) THEN 'repeated'
        ELSE 'ok'
    END AS verdict
FROM lines
