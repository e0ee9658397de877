WITH cohort AS (
    SELECT sr_id,
        regexp_extract_all(body, '"name":"vendor_tracking_id","type":"string","value":"([^"]*)', 1)[-1] AS tracking_id,
        regexp_extract_all(body, '"name":"shipment_movement_type","type":"string","value":"([^"]*)', 1)[-1] AS zone
    FROM requests JOIN request_blobs USING (sr_id)
    WHERE created_at BETWEEN '2023-08-01 00:00:00' AND '2023-08-15 23:59:59'
        AND client_id <> 'C0'
        AND sr_type IN ('NONFA_FORWARD_LARGE', 'NONFA_RVP_LARGE')
        AND sr_id IN (SELECT sr_id FROM tracking_events)
), dated AS (
    SELECT tracking_id, zone,
        (SELECT min(event_time) FROM tracking_events
            WHERE sr_id = c.sr_id AND status = 'PickupReceived') AS pickup_date,
        (SELECT min(event_time) FROM tracking_events
            WHERE sr_id = c.sr_id AND status = 'InscannedAtFacility') AS mh_in_scan_date,
        (SELECT min(event_time) FROM tracking_events
            WHERE sr_id = c.sr_id AND status = 'InscannedAtDH') AS dh_in_scan_date,
        (SELECT min(event_time) FROM tracking_events
            WHERE sr_id = c.sr_id AND status = 'ShipmentRtoConfirmed') AS rto_request_date,
        (SELECT min(event_time) FROM tracking_events
            WHERE sr_id = c.sr_id AND status = 'ShipmentDelivered') AS delivered_date
    FROM cohort c
    WHERE tracking_id IS NOT NULL
), billed AS (
    SELECT DISTINCT ON (tracking_id) *
    FROM dated
    ORDER BY pickup_date, mh_in_scan_date, dh_in_scan_date, rto_request_date, delivered_date, zone
), tracked AS (
    SELECT tracking_id,
        try_cast(body AS JSON) -> '$.payload.serviceRequest' AS request,
        request -> '$.serviceRequestData.shipment' AS shipment
    FROM track_documents
)
SELECT tracking_id, tracking_id AS lr_id, tracking_id AS merchant_id,
    request ->> 'clientId' AS client_id,
    pickup_date, mh_in_scan_date, dh_in_scan_date, rto_request_date, delivered_date,
    if((request ->> 'serviceRequestType') = 'NONFA_FORWARD_LARGE', 'FORWARD', 'REVERSE') AS shipment_type,
    request ->> 'status' AS shipment_status,
    zone,
    request ->> 'serviceStartDate' AS shipment_status_date,
    shipment ->> '$.payment.paymentDetails[0].type' AS payment_type,
    request ->> 'clientServiceRequestId' AS docket_id,
    request ->> 'status' AS docket_status,
    (shipment ->> '$.shipmentDimension.length.value')::DOUBLE AS length,
    (shipment ->> '$.shipmentDimension.breadth.value')::DOUBLE AS breadth,
    (shipment ->> '$.shipmentDimension.height.value')::DOUBLE AS height,
    (shipment ->> '$.shipmentItems[0].item.itemWeight.value')::DOUBLE AS item_weight,
    (shipment ->> '$.shipmentDimension.volumetricWeight.value')::DOUBLE AS vol_weight,
    (shipment ->> '$.shipmentWeight.value')::DOUBLE AS shipment_weight,
    request ->> '$.serviceRequestData.source.address.pincode' AS source_pincode,
    request ->> '$.serviceRequestData.destination.address.pincode' AS destination_pincode,
    request ->> '$.serviceRequestData.source.address.state' AS source_state,
    request ->> '$.serviceRequestData.destination.address.state' AS destination_state,
    (shipment ->> '$.shipmentItems[0].item.payment.totalAmount.value')::DECIMAL(18, 2) AS shipment_value,
    (shipment ->> '$.shipmentItems[0].totalPayment.amountToCollect.value')::DECIMAL(18, 2) AS amount_to_collect
FROM billed LEFT JOIN tracked USING (tracking_id)
