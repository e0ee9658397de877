WITH tracked AS (
    SELECT tracking_id,
        try_cast(body AS JSON) -> '$.payload.serviceRequest' AS request,
        request -> '$.serviceRequestData.shipment' AS shipment
    FROM track_documents
), probes AS (
    SELECT tracking_id, request ->> 'clientId' AS client_id,
        (shipment ->> '$.payment.totalAmount.value')::DECIMAL(18, 2) AS amount
    FROM tracked
), booked AS (
    SELECT client_id, (try_cast(body AS JSON) ->> '$.shipment.payment.totalAmount.value')::DECIMAL(18, 2) AS amount
    FROM requests JOIN request_blobs USING (sr_id)
), ranked AS (
    SELECT DISTINCT client_id, amount, rank() OVER (PARTITION BY client_id ORDER BY amount DESC NULLS LAST) AS place
    FROM booked
)
SELECT tracking_id, client_id, amount, coalesce(place, 0) - 1 AS first_position
FROM probes LEFT JOIN ranked USING (client_id, amount)
WHERE client_id IS NOT NULL AND amount IS NOT NULL
