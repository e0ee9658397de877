WITH lanes AS (
    SELECT from_hub, to_hub, count(*) AS trips, list_sort(list(epoch(arrived_at - left_at) / 3600)) AS hours
    FROM (SELECT DISTINCT * FROM route_events)
    WHERE from_hub IS NOT NULL AND to_hub IS NOT NULL AND arrived_at >= left_at
    GROUP BY ALL
)
SELECT from_hub, to_hub, trips, list_avg(hours) AS mean_hours,
    hours[(trips * 50 + 99) // 100] AS p50_hours, hours[(trips * 90 + 99) // 100] AS p90_hours
FROM lanes
