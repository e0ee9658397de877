WITH cohort AS (
    SELECT sr_id,
        regexp_extract_all(body, '"name":"vendor_tracking_id","type":"string","value":"([^"]*)', 1)[-1] AS tracking_id
    FROM requests JOIN request_blobs USING (sr_id)
    WHERE created_at BETWEEN '2023-06-01 00:00:00' AND '2023-07-31 23:59:59'
        AND client_id <> 'C0'
        AND sr_type IN ('NONFA_FORWARD_LARGE', 'NONFA_RVP_LARGE')
        AND sr_id IN (SELECT sr_id FROM tracking_events)
), tracked AS (
    SELECT tracking_id,
        try_cast(body AS JSON) -> '$.payload.serviceRequest' AS request,
        request -> '$.serviceRequestData.shipment' AS shipment
    FROM track_documents
), report AS (
    SELECT tracking_id, tracking_id AS lr_id, tracking_id AS merchant_id,
        request ->> 'clientId' AS client_id,
        event_time AS delivered_time,
        if((request ->> 'serviceRequestType') = 'NONFA_FORWARD_LARGE', 'FORWARD', 'REVERSE') AS shipment_type,
        request ->> 'status' AS shipment_status,
        request ->> 'serviceStartDate' AS shipment_status_date,
        shipment ->> '$.payment.paymentDetails[0].type' AS payment_type,
        (shipment ->> '$.payment.totalAmount.value')::DECIMAL(18, 2) AS shipment_value,
        (shipment ->> '$.payment.amountToCollect.value')::DECIMAL(18, 2) AS amount_to_collect
    FROM cohort c
        LEFT JOIN tracking_events e ON e.sr_id = c.sr_id AND e.status = 'ShipmentDelivered'
        LEFT JOIN tracked USING (tracking_id)
    WHERE tracking_id IS NOT NULL
)
SELECT DISTINCT ON (
    lower(tracking_id), lower(client_id), delivered_time, shipment_type, lower(shipment_status),
    lower(shipment_status_date), lower(payment_type), shipment_value, amount_to_collect
) *
FROM report
ORDER BY tracking_id
