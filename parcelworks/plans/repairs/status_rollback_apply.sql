WITH listed AS (
    SELECT DISTINCT split_part(line, ',', 1) AS tracking_id
    FROM input_lines
    WHERE kind = 'ids' AND split_part(line, ',', 1) NOT IN ('', 'tracking_id')
), resolved AS (
    SELECT tracking_id, sr_id, try_cast(body AS JSON) AS history,
        history -> '$.payload[#-1].serviceRequestsTrackData' AS entries
    FROM listed LEFT JOIN tracking_index USING (tracking_id) LEFT JOIN track_histories USING (sr_id)
), changes AS (
    SELECT DISTINCT sr_id, entries ->> '$[#-2].status' AS previous_status
    FROM resolved
    WHERE json_exists(history, '$.statusCode') AND (entries ->> '$[#-1].status') = 'SentToAssets'
)
SELECT sr_id, coalesce(previous_status, r.status) AS status, previous_status IS NOT NULL AS rolled_back,
    count(event_id) FILTER (previous_status IS NULL OR e.status IS DISTINCT FROM 'SentToAssets') AS event_rows,
    count(event_id) FILTER (previous_status IS NOT NULL AND e.status = 'SentToAssets') AS removed_rows
FROM requests r LEFT JOIN changes USING (sr_id) LEFT JOIN tracking_events e USING (sr_id)
GROUP BY sr_id, previous_status, r.status
