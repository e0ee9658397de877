SELECT DISTINCT event_id, sr_id, status, event_time, created_at,
    CASE
        WHEN status IS NULL OR event_time IS NULL THEN 'invalid'
        WHEN event_time > created_at + INTERVAL 5 MINUTE THEN 'clock_ahead'
        WHEN created_at > event_time + INTERVAL 24 HOUR THEN 'late'
        ELSE 'accepted'
    END AS route
FROM tracking_events
