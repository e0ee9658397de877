WITH ordered AS (
    SELECT *, max(event_time) OVER (PARTITION BY sr_id ORDER BY created_at, event_id) AS newest_so_far
    FROM (SELECT DISTINCT * FROM tracking_events)
)
SELECT origin_system, created_at::DATE AS stored_day, count(*) AS event_count,
    count(*) FILTER (event_time IS NULL) AS no_time,
    count(*) FILTER (event_time > created_at) AS clock_ahead,
    count(*) FILTER (created_at > event_time + INTERVAL 1 HOUR) AS over_1_hour,
    count(*) FILTER (created_at > event_time + INTERVAL 24 HOUR) AS over_1_day,
    count(*) FILTER (newest_so_far > event_time) AS out_of_order
FROM ordered
GROUP BY ALL
