SELECT id AS shipment_id, tracking_id, vendor_id, created_at
FROM shipments s
WHERE created_at <= '2023-08-18 20:00:00' AND tracking_id IS NOT NULL AND NOT EXISTS (
    FROM route_events r
    WHERE r.tracking_id = s.tracking_id AND left_at BETWEEN created_at AND created_at + INTERVAL 72 HOUR
)
