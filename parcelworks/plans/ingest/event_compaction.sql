SELECT *, count(*) OVER same_scan AS copies
FROM tracking_events
WINDOW same_scan AS (PARTITION BY sr_id, status, location, event_time, if(event_time IS NULL, event_id, NULL))
QUALIFY row_number() OVER (same_scan ORDER BY created_at, event_id) = 1
