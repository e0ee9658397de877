WITH known AS (
    SELECT tracking_id AS label FROM creation_failures
    UNION SELECT tracking_id FROM tracking_index
    UNION SELECT tracking_id FROM shipments
    UNION SELECT tracking_id FROM route_events
    UNION SELECT group_id FROM outbound_messages
), flagged AS (
    SELECT label,
        EXISTS (FROM creation_failures WHERE tracking_id = label) AS in_failures,
        EXISTS (FROM tracking_index WHERE tracking_id = label) AS in_index,
        EXISTS (FROM shipments WHERE tracking_id = label) AS in_shipments,
        EXISTS (FROM route_events WHERE tracking_id = label) AS in_routes,
        EXISTS (FROM outbound_messages WHERE group_id = label) AS in_messages
    FROM known
    WHERE label IS NOT NULL
)
SELECT in_failures, in_index, in_shipments, in_routes, in_messages, count(*) AS id_count, min(label) AS first_id
FROM flagged
GROUP BY ALL
