WITH steps AS (
    SELECT sr_id, lag(status) OVER in_order AS from_status, status AS to_status,
        epoch(event_time - lag(event_time) OVER in_order) / 3600 AS hours
    FROM (SELECT DISTINCT sr_id, event_time, status FROM tracking_events)
    WHERE event_time IS NOT NULL AND status IS NOT NULL
    WINDOW in_order AS (PARTITION BY sr_id ORDER BY event_time, status)
)
SELECT from_status, to_status, count(*) AS step_count, count(DISTINCT sr_id) AS request_count,
    avg(hours) AS mean_hours, max(hours) AS max_hours
FROM steps
WHERE from_status IS NOT NULL
GROUP BY ALL
