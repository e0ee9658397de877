SELECT tracking_id
FROM shipments
WHERE vendor_id IN (1, 2) AND created_at >= '2023-06-09 21:00:00' AND tracking_id IS NOT NULL
EXCEPT
SELECT tracking_id FROM route_events
