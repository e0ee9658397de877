WITH mornings AS (
    SELECT sr_id, client_id, created_at::DATE + unnest([1, 2, 3, 4, 5, 6, 7]) AS run_date FROM requests
), latest AS (
    SELECT run_date, client_id, status
    FROM mornings m JOIN tracking_events e ON e.sr_id = m.sr_id AND e.created_at < m.run_date
    QUALIFY row_number() OVER (PARTITION BY m.sr_id, run_date ORDER BY created_at DESC, event_id DESC) = 1
)
SELECT run_date, client_id, count(*) AS stuck_count
FROM latest
WHERE status = 'SentToShipping' AND run_date BETWEEN '2023-06-01' AND '2023-08-21'
GROUP BY ALL
