WITH checked (link, key, found) AS (
    SELECT 'request_blob', sr_id::VARCHAR, sr_id IN (SELECT sr_id FROM request_blobs)
    FROM requests
    UNION ALL
    SELECT 'request_event', sr_id::VARCHAR, sr_id IN (SELECT sr_id FROM tracking_events)
    FROM requests
    UNION ALL
    SELECT 'request_shipment', client_request_id::VARCHAR,
        client_request_id IN (SELECT merchant_reference_id FROM shipments)
    FROM requests
    UNION ALL
    SELECT 'event_request', sr_id::VARCHAR, sr_id IN (SELECT sr_id FROM requests)
    FROM tracking_events
    UNION ALL
    SELECT 'history_shipment', shipment_id::VARCHAR, shipment_id IN (SELECT id FROM shipments)
    FROM status_history
    UNION ALL
    SELECT 'index_request', sr_id::VARCHAR, sr_id IN (SELECT sr_id FROM requests)
    FROM tracking_index
    UNION ALL
    SELECT 'index_history', sr_id::VARCHAR, sr_id IN (SELECT sr_id FROM track_histories)
    FROM tracking_index
    UNION ALL
    SELECT 'shipment_document', tracking_id::VARCHAR, tracking_id IN (SELECT tracking_id FROM track_documents)
    FROM shipments
), links AS (
    SELECT unnest(['request_blob', 'request_event', 'request_shipment', 'event_request',
        'history_shipment', 'index_request', 'index_history', 'shipment_document']) AS link
)
SELECT links.link, count(checked.link) AS row_count, count(checked.link) - count(key) AS null_rows,
    count(key) FILTER (found IS NOT TRUE) AS broken_rows,
    count(DISTINCT key) FILTER (found IS NOT TRUE) AS broken_keys
FROM links LEFT JOIN checked ON checked.link = links.link
GROUP BY links.link
