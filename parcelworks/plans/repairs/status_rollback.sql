WITH listed AS (
    SELECT DISTINCT split_part(line, ',', 1) AS tracking_id
    FROM input_lines
    WHERE kind = 'ids' AND split_part(line, ',', 1) NOT IN ('', 'tracking_id')
), resolved AS (
    SELECT tracking_id, sr_id, try_cast(body AS JSON) AS history,
        history -> '$.payload[#-1].serviceRequestsTrackData' AS entries
    FROM listed LEFT JOIN tracking_index USING (tracking_id) LEFT JOIN track_histories USING (sr_id)
)
SELECT tracking_id, sr_id,
    CASE
        WHEN sr_id IS NULL THEN 'not_found'
        WHEN json_type(history) IS DISTINCT FROM 'OBJECT' THEN 'bad_history'
        WHEN NOT json_exists(history, '$.statusCode') THEN 'skipped'
        WHEN coalesce(json_array_length(entries), 0) < 2 THEN 'short_history'
        WHEN (entries ->> '$[#-1].status') IS DISTINCT FROM 'SentToAssets' THEN 'not_stuck'
        WHEN (entries ->> '$[#-2].status') IS NULL THEN 'no_previous'
        ELSE 'rollback'
    END AS outcome,
    if(outcome = 'rollback', entries ->> '$[#-2].status', NULL) AS previous_status
FROM resolved
