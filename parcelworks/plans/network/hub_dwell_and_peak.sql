WITH stays AS (
    SELECT to_hub AS hub, arrived_at AS came_at, lead(left_at) OVER in_order AS went_at
    FROM (SELECT DISTINCT * FROM route_events WHERE tracking_id IS NOT NULL AND left_at IS NOT NULL)
    WINDOW in_order AS (PARTITION BY tracking_id ORDER BY left_at, from_hub, to_hub, arrived_at)
    QUALIFY lead(from_hub) OVER in_order = to_hub AND came_at < went_at
), occupancy AS (
    SELECT a.hub, a.came_at, count(*) AS held
    FROM (SELECT DISTINCT hub, came_at FROM stays) a
        JOIN stays s ON s.hub = a.hub AND s.came_at <= a.came_at AND a.came_at < s.went_at
    GROUP BY ALL
), peaks AS (
    SELECT DISTINCT ON (hub) hub, held AS peak_parcels, came_at AS peak_at FROM occupancy ORDER BY held DESC, came_at
)
SELECT hub, count(*) AS stays, avg(epoch(went_at - came_at) / 3600) AS mean_hours, peak_parcels, peak_at
FROM stays JOIN peaks USING (hub)
GROUP BY ALL
