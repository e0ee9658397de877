WITH listed AS (
    SELECT DISTINCT split_part(line, ',', 1) AS tracking_id
    FROM input_lines
    WHERE kind = 'ids' AND split_part(line, ',', 1) NOT IN ('', 'tracking_id')
), resolved AS (
    SELECT tracking_id AS listed_id,
        try_cast(body AS JSON) AS history,
        history -> '$.payload[#-1].serviceRequest.serviceRequestData' AS route,
        if(json_type(history) = 'OBJECT', 'mismatch', 'rejected') AS outcome,
        route ->> '$.pickupVendor.trackingIds[0]' AS pickup_tracking_id,
        route ->> '$.source.address.addressId' AS source_address_id,
        route ->> '$.returnLocation.address.addressId' AS return_address_id
    FROM listed LEFT JOIN tracking_index USING (tracking_id) LEFT JOIN track_histories USING (sr_id)
)
SELECT listed_id, outcome, pickup_tracking_id, source_address_id, return_address_id
FROM resolved
WHERE outcome = 'rejected'
    OR (json_exists(history, '$.statusCode') AND source_address_id IS DISTINCT FROM return_address_id)
