WITH tracked AS (
    SELECT tracking_id,
        try_cast(body AS JSON) -> '$.payload.serviceRequest' AS request,
        request -> '$.serviceRequestData.shipment' AS shipment
    FROM track_documents
), amounts AS (
    SELECT tracking_id, request ->> 'clientId' AS client_id,
        coalesce(json_array_length(shipment, '$.shipmentItems'), 0)::INTEGER AS item_count,
        (shipment ->> '$.payment.amountToCollect.value')::DECIMAL(18, 2) AS shipment_amount,
        coalesce(list_sum([
            (item ->> '$.totalPayment.amountToCollect.value')::DECIMAL(18, 2)
            FOR item IN json_extract(shipment, '$.shipmentItems[*]')
        ]), 0)::DECIMAL(28, 2) AS items_amount
    FROM tracked
)
SELECT *, (shipment_amount - items_amount)::DECIMAL(28, 2) AS difference
FROM amounts
WHERE shipment_amount <> items_amount
