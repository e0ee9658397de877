WITH trips AS (
    SELECT *, row_number() OVER so_far AS number, list_contains(list(from_hub) OVER so_far, to_hub) AS comes_back
    FROM (SELECT DISTINCT * FROM route_events)
    WHERE tracking_id IS NOT NULL AND left_at IS NOT NULL AND from_hub LIKE 'MH%' AND to_hub LIKE 'MH%'
    WINDOW so_far AS (PARTITION BY tracking_id ORDER BY left_at, from_hub, to_hub, arrived_at NULLS LAST)
), parcels AS (
    SELECT tracking_id, flatten(list([from_hub, to_hub] ORDER BY number)) AS stops, count(*) AS trip_count,
        count(*) FILTER (comes_back) AS comebacks, arg_min(to_hub, number) FILTER (comes_back) AS loop_hub
    FROM trips
    GROUP BY tracking_id
    HAVING comebacks > 0
), losses AS (
    SELECT tracking_id,
        epoch_us(max(arrived_at) FILTER (comes_back AND to_hub = loop_hub))
            - epoch_us(min(left_at) FILTER (from_hub = loop_hub)) AS lost
    FROM trips JOIN parcels USING (tracking_id)
    GROUP BY tracking_id
)
SELECT tracking_id, list_filter(stops, lambda hub, n: n = 1 OR hub <> stops[n - 1]) AS route, trip_count, comebacks,
    loop_hub, if(lost >= 0, lost // 1000000, NULL) AS seconds_lost
FROM parcels JOIN losses USING (tracking_id)
