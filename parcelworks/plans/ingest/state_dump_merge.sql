WITH lines AS (
    SELECT line_id, line, string_split(line, chr(9)) AS field,
        len(field) = 4 AND regexp_full_match(field[1], '[0-9]{1,18}') AND (
            field[4] = 'NULL' OR strftime(try_cast(field[4] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = field[4]
        ) IS TRUE AS valid
    FROM input_lines
    WHERE kind = 'dump'
), versions AS (
    SELECT id, tracking_id, state, updated_at, NULL AS line_id FROM shipments
    UNION ALL
    SELECT try_cast(field[1] AS BIGINT), nullif(field[2], 'NULL'), nullif(field[3], 'NULL'),
        try_cast(field[4] AS TIMESTAMP), line_id
    FROM lines
    WHERE valid
), newest AS (
    SELECT DISTINCT ON (id) * FROM versions ORDER BY updated_at DESC NULLS LAST, line_id DESC NULLS FIRST
)
SELECT n.id, n.tracking_id, n.state, n.updated_at, s.merchant_code,
    CASE WHEN s.id IS NULL THEN 'inserted' WHEN line_id IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM newest n LEFT JOIN shipments s ON s.id = n.id
