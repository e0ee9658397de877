WITH nodes AS (
    SELECT tracking_id, regexp_replace(node.fullkey[3:], '\[[0-9]+\]', '[]', 'g') AS path, node.type
    FROM track_documents, json_tree(try_cast(body AS JSON)) AS node
    WHERE starts_with(node.fullkey, '$.')
)
SELECT path,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type SIMILAR TO 'U?BIGINT|DOUBLE' THEN 'number' ELSE lower(type) END
        AS json_type,
    count(DISTINCT tracking_id) AS document_count, count(*) AS value_count
FROM nodes
GROUP BY ALL
