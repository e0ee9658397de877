WITH latest AS (
    SELECT DISTINCT ON (sr_id) sr_id, status AS event_status
    FROM tracking_events
    WHERE status IS NOT NULL
    ORDER BY created_at DESC, event_id DESC
), opinions AS (
    SELECT sr_id, status AS request_status, event_status,
        try_cast(body AS JSON) ->> '$.payload[#-1].serviceRequestsTrackData[#-1].status' AS history_status,
        [lower(request_status), lower(event_status), lower(history_status)] AS votes
    FROM requests LEFT JOIN latest USING (sr_id) LEFT JOIN track_histories USING (sr_id)
)
SELECT sr_id, request_status, event_status, history_status,
    CASE
        WHEN votes[2] = votes[3] THEN 'request'
        WHEN votes[1] = votes[3] THEN 'event'
        WHEN votes[1] = votes[2] THEN 'history'
        ELSE 'unclear'
    END AS odd_one
FROM opinions
WHERE list_unique(votes) > 1
