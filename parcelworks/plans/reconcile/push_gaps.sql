WITH due AS (
    SELECT tracking_id,
        if(new_status IN ('dispatched', 'delivered'), 'shipment_' || new_status, new_status) AS push_status,
        min(h.created_at) AS happened_at
    FROM status_history h JOIN shipments s ON s.id = h.shipment_id
    WHERE new_status IN ('pickup_done', 'pickup_cancelled', 'dispatched', 'delivered') AND tracking_id IS NOT NULL
    GROUP BY ALL
), pushed AS (
    SELECT group_id AS tracking_id, try_cast(message AS JSON) ->> 'status' AS push_status, min(created_at) AS pushed_at
    FROM outbound_messages
    GROUP BY ALL
)
SELECT tracking_id, push_status, happened_at, pushed_at, if(pushed_at IS NULL, 'missing', 'late') AS gap
FROM due LEFT JOIN pushed USING (tracking_id, push_status)
WHERE happened_at < '2023-08-21 19:00:00' AND (pushed_at IS NULL OR pushed_at > happened_at + INTERVAL 1 HOUR)
