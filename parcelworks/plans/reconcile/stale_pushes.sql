WITH pushes AS (
    SELECT DISTINCT group_id AS tracking_id, created_at AS pushed_at,
        try_cast(message AS JSON) ->> 'status' AS pushed_status
    FROM outbound_messages
), judged AS (
    SELECT DISTINCT ON (tracking_id, pushed_at, pushed_status)
        tracking_id, pushed_at, pushed_status, new_status AS actual_state, h.created_at AS state_since
    FROM pushes JOIN shipments s USING (tracking_id) JOIN status_history h ON h.shipment_id = s.id
    WHERE new_status IS NOT NULL AND h.created_at <= pushed_at
    ORDER BY h.created_at DESC, history_id DESC
)
SELECT * FROM judged WHERE regexp_replace(lower(pushed_status), '^shipment_', '') <> actual_state
