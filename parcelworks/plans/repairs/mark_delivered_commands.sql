WITH listed AS (
    SELECT DISTINCT split_part(line, ',', 1) AS tracking_id
    FROM input_lines
    WHERE kind = 'ids' AND split_part(line, ',', 1) NOT IN ('', 'tracking_id')
)
SELECT left(sha256(json_array('mark_delivered', 'initial', tracking_id)::VARCHAR), 32) AS command_id,
    'POST' AS method, tracking_id AS entity_key,
    '{"delivery_entity":"Customer","responsible":"OPS","update_time":1692648000000,'
        || '"status":"delivered","open_box_delivery":false}' AS body
FROM listed
