WITH lines AS (
    SELECT kind, CASE kind WHEN 'ids' THEN 1 WHEN 'backfill' THEN 4 WHEN 'replay' THEN 2 END AS needed,
        string_split(line, ',')[:needed] AS fields, array_to_string(fields, ',') AS arguments
    FROM input_lines
)
SELECT DISTINCT left(sha256(json_array(kind, arguments)::VARCHAR), 32) AS command_id, kind, arguments,
    fields[1] AS entity_key
FROM lines
WHERE len(fields) = needed AND NOT list_contains(fields, '') AND fields[1] NOT IN ('tracking_id', 'sr_id')
    AND (kind = 'ids' OR regexp_full_match(fields[if(kind = 'replay', 1, 2)], '[0-9]{1,18}'))
