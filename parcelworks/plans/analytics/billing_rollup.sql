WITH tracked AS (
    SELECT tracking_id,
        try_cast(body AS JSON) -> '$.payload.serviceRequest' AS request,
        request -> '$.serviceRequestData.shipment' AS shipment
    FROM track_documents
), delivered AS (
    SELECT shipment, request ->> 'clientId' AS client_id,
        request ->> '$.serviceRequestData.destination.address.state' AS destination_state,
        shipment ->> '$.payment.paymentDetails[0].type' AS payment_type
    FROM tracked
    WHERE (request ->> 'status') = 'ShipmentDelivered'
)
SELECT (3 - grouping(client_id) - grouping(destination_state) - grouping(payment_type))::INTEGER AS depth,
    client_id, destination_state, payment_type, count(*) AS shipment_count,
    sum((shipment ->> '$.payment.totalAmount.value')::DECIMAL(18, 2))::DECIMAL(28, 2) AS total_value,
    sum((shipment ->> '$.payment.amountToCollect.value')::DECIMAL(18, 2))::DECIMAL(28, 2) AS total_to_collect,
    sum(greatest(
        (shipment ->> '$.shipmentWeight.value')::DOUBLE,
        (shipment ->> '$.shipmentDimension.volumetricWeight.value')::DOUBLE
    )) AS chargeable_weight
FROM delivered
GROUP BY ROLLUP (client_id, destination_state, payment_type)
HAVING count(*) > 0
