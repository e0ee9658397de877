SELECT sr_id, status AS current_status, created_at AS current_at,
    lag(status) OVER stored AS previous_status, lag(created_at) OVER stored AS previous_at,
    row_number() OVER stored AS event_count
FROM (SELECT DISTINCT * FROM tracking_events)
WINDOW stored AS (PARTITION BY sr_id ORDER BY created_at, event_id)
QUALIFY lead(event_id) OVER stored IS NULL
