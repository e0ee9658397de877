SELECT sr_id, last(status ORDER BY event_time, event_id) AS status, max(event_time) AS status_time,
    last(event_id ORDER BY event_time, event_id) AS event_id,
    last(location ORDER BY event_time, event_id) FILTER (location IS NOT NULL) AS last_location
FROM tracking_events
WHERE status IS NOT NULL AND event_time IS NOT NULL
GROUP BY sr_id
