WITH paused AS (
    SELECT tracking_id, created_at,
        created_at > lag(created_at) OVER (PARTITION BY tracking_id ORDER BY created_at) + INTERVAL 30 MINUTE AS opens
    FROM creation_failures
    WHERE tracking_id IS NOT NULL
)
SELECT tracking_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS attempts
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY tracking_id ORDER BY created_at) AS burst FROM paused)
GROUP BY tracking_id, burst
