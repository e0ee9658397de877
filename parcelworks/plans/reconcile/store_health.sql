SELECT 'requests' AS table_name, count(*) AS row_count,
    count(*) FILTER (sr_id IS NULL OR created_at IS NULL) AS incomplete_rows,
    (SELECT count(key) FROM (
        SELECT sr_id AS key FROM requests GROUP BY 1 HAVING count(*) > 1
    )) AS clashing_keys
FROM requests
UNION ALL
SELECT 'request_blobs', count(*),
    count(*) FILTER (sr_id IS NULL),
    (SELECT count(key) FROM (
        SELECT sr_id AS key FROM request_blobs GROUP BY 1 HAVING count(*) > 1
    ))
FROM request_blobs
UNION ALL
SELECT 'tracking_events', count(*),
    count(*) FILTER (event_id IS NULL OR sr_id IS NULL OR created_at IS NULL),
    (SELECT count(key) FROM (
        SELECT event_id AS key FROM (SELECT DISTINCT * FROM tracking_events) GROUP BY 1 HAVING count(*) > 1
    ))
FROM tracking_events
UNION ALL
SELECT 'shipments', count(*),
    count(*) FILTER (id IS NULL OR created_at IS NULL),
    (SELECT count(key) FROM (
        SELECT id AS key FROM shipments GROUP BY 1 HAVING count(*) > 1
    ))
FROM shipments
UNION ALL
SELECT 'status_history', count(*),
    count(*) FILTER (history_id IS NULL OR shipment_id IS NULL OR created_at IS NULL),
    (SELECT count(key) FROM (
        SELECT history_id AS key FROM status_history GROUP BY 1 HAVING count(*) > 1
    ))
FROM status_history
UNION ALL
SELECT 'route_events', count(*),
    0,
    0
FROM route_events
UNION ALL
SELECT 'creation_failures', count(*),
    count(*) FILTER (id IS NULL OR created_at IS NULL OR day IS NULL),
    (SELECT count(key) FROM (
        SELECT id AS key FROM creation_failures GROUP BY 1 HAVING count(*) > 1
    ))
FROM creation_failures
UNION ALL
SELECT 'outbound_messages', count(*),
    count(*) FILTER (created_at IS NULL OR day IS NULL),
    0
FROM outbound_messages
UNION ALL
SELECT 'tracking_index', count(*),
    count(*) FILTER (tracking_id IS NULL OR sr_id IS NULL),
    (SELECT count(key) FROM (
        SELECT tracking_id AS key FROM tracking_index GROUP BY 1 HAVING count(*) > 1
    ))
FROM tracking_index
UNION ALL
SELECT 'track_documents', count(*),
    count(*) FILTER (tracking_id IS NULL),
    (SELECT count(key) FROM (
        SELECT tracking_id AS key FROM track_documents GROUP BY 1 HAVING count(*) > 1
    ))
FROM track_documents
UNION ALL
SELECT 'track_histories', count(*),
    count(*) FILTER (sr_id IS NULL),
    (SELECT count(key) FROM (
        SELECT sr_id AS key FROM track_histories GROUP BY 1 HAVING count(*) > 1
    ))
FROM track_histories
UNION ALL
SELECT 'input_lines', count(*),
    count(*) FILTER (line_id IS NULL OR kind IS NULL OR file_name IS NULL OR line IS NULL),
    (SELECT count(key) FROM (
        SELECT line_id AS key FROM input_lines GROUP BY 1 HAVING count(*) > 1
    ))
FROM input_lines
