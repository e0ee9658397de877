SELECT tracking_id, min(store) AS only_in, count(*) AS row_count
FROM (
    SELECT tracking_id, 'shipments' AS store FROM shipments
    UNION ALL SELECT tracking_id, 'route_events' FROM route_events
)
WHERE tracking_id IS NOT NULL
GROUP BY tracking_id
HAVING count(DISTINCT store) = 1
