WITH tracked AS (
    SELECT tracking_id,
        try_cast(body AS JSON) -> '$.payload.serviceRequest' AS request,
        request -> '$.serviceRequestData.shipment' AS shipment
    FROM track_documents
), lists AS (
    SELECT tracking_id, shipment,
        [detail ->> 'type' FOR detail IN json_extract(shipment, '$.payment.paymentDetails[*]')] AS kinds,
        [
            (item ->> '$.totalPayment.amountToCollect.value')::DECIMAL(18, 2)
            FOR item IN json_extract(shipment, '$.shipmentItems[*]')
        ] AS amounts
    FROM tracked
    WHERE json_type(shipment) = 'OBJECT'
)
SELECT tracking_id,
    if(json_type(shipment, '$.payment.paymentDetails') = 'ARRAY', kinds, NULL) AS payment_types,
    if(json_type(shipment, '$.shipmentItems') = 'ARRAY', amounts, NULL) AS amounts_to_collect,
    list_aggregate(kinds, 'string_agg', ' ') AS payment_label
FROM lists
