WITH listed AS (
    SELECT DISTINCT split_part(line, ',', 1) AS tracking_id
    FROM input_lines
    WHERE kind = 'ids' AND split_part(line, ',', 1) NOT IN ('', 'tracking_id')
), entries (tracking_id, store, happened_at, detail) AS (
    SELECT tracking_id, 'failure', created_at, reason FROM creation_failures
    UNION SELECT tracking_id, 'event', event_time, status FROM tracking_index JOIN tracking_events USING (sr_id)
    UNION SELECT tracking_id, 'shipping', h.created_at, new_status
        FROM shipments JOIN status_history h ON shipment_id = id
    UNION SELECT tracking_id, 'route', left_at, from_hub FROM route_events
    UNION SELECT group_id, 'push', created_at, message FROM outbound_messages
)
SELECT tracking_id,
    row_number() OVER (PARTITION BY tracking_id ORDER BY happened_at, store, detail NULLS LAST) AS step_no,
    store, happened_at, detail
FROM entries JOIN listed USING (tracking_id)
WHERE happened_at IS NOT NULL
