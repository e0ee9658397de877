WITH known AS (
    SELECT * FROM tracking_events WHERE created_at <= '2023-08-21 20:00:00'
), starts AS (
    SELECT sr_id, min(created_at) AS waiting_since FROM known WHERE status = 'SentToShipping' GROUP BY sr_id
)
SELECT sr_id, waiting_since,
    min(created_at) FILTER (status <> 'SentToShipping' AND created_at >= waiting_since) AS resolved_at
FROM starts JOIN known USING (sr_id)
GROUP BY sr_id, waiting_since
HAVING coalesce(resolved_at, TIMESTAMP '2023-08-21 20:00:00') > waiting_since + INTERVAL 24 HOUR
