WITH lists AS (
    SELECT sr_id, try_cast(body AS JSON) -> '$.payload[#-1].serviceRequestsTrackData' AS entries
    FROM track_histories
    WHERE json_type(entries) = 'ARRAY'
), listed AS (
    SELECT sr_id, status, count(*) AS n
    FROM (SELECT sr_id, unnest(entries ->> '$[*].status') AS status FROM lists)
    GROUP BY ALL
), scanned AS (
    SELECT sr_id, status, count(*) AS n
    FROM (SELECT DISTINCT sr_id, status, location, event_time FROM tracking_events SEMI JOIN lists USING (sr_id))
    GROUP BY ALL
)
SELECT sr_id, status, coalesce(listed.n, 0) AS history_count, coalesce(scanned.n, 0) AS event_count
FROM listed FULL JOIN scanned USING (sr_id, status)
WHERE status IS NOT NULL AND history_count <> event_count
