WITH lines AS (
    SELECT line_id, line, string_split(line, chr(9)) AS field,
        len(field) = 4 AND regexp_full_match(field[1], '[0-9]{1,18}') AND (
            field[4] = 'NULL' OR strftime(try_cast(field[4] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = field[4]
        ) IS TRUE AS valid
    FROM input_lines
    WHERE kind = 'dump'
)
SELECT line_id, valid, try_cast(field[1] AS BIGINT) AS id, nullif(field[2], 'NULL') AS tracking_id,
    nullif(field[3], 'NULL') AS state, try_cast(field[4] AS TIMESTAMP) AS updated_at, NULL::VARCHAR AS raw_line
FROM lines
WHERE valid
UNION ALL
SELECT line_id, valid, NULL, NULL, NULL, NULL, line FROM lines WHERE NOT valid AND line <> '' AND field[1] <> 'id'
