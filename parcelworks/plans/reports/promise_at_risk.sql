WITH due AS (
    SELECT r.*, try_cast(body AS JSON) AS booking, booking ->> '$.shipment.shipmentId' AS shipment_id
    FROM requests r JOIN request_blobs USING (sr_id)
    WHERE client_id = 'C1'
        AND service_completion_date::DATE = '2023-08-21'
        AND sr_type IN ('FA_FORWARD', 'FA_RVP', 'NONFA_FORWARD', 'NONFA_RVP', 'FAST_FORWARD')
        AND lower(status) NOT IN ('shipmentdelivered', 'shipmentrtocompleted', 'pickupcancelled',
            'shipmentrtoconfirmed', 'shipmentundeliveredattempted', 'shipmentoutfordelivery')
), sorting AS (
    SELECT DISTINCT ON (sr_id) sr_id, location, event_time
    FROM tracking_events
    WHERE status = 'InscannedAtFacility' AND origin_system = 'hub'
    ORDER BY created_at DESC, event_id DESC
), delivery AS (
    SELECT DISTINCT ON (sr_id) sr_id, location
    FROM tracking_events
    WHERE status = 'InscannedAtDH'
    ORDER BY created_at DESC, event_id DESC
), shipped AS (
    SELECT DISTINCT ON (merchant_reference_id) merchant_reference_id AS shipment_id, tracking_id, state
    FROM shipments
    ORDER BY id
)
SELECT sr_id, shipment_id, tracking_id, 'Forward' AS shipment_type, coalesce(tier, 'NA') AS tier,
    booking ->> '$.source.address.pincode' AS source_pincode,
    booking ->> '$.customer.shippingAddress.pincode' AS delivery_pincode,
    strftime(service_completion_date, '%Y-%m-%d %H:%M:%S') AS promise_date,
    booking ->> '$.shipment.payment.paymentDetails[0].type' AS payment_type,
    (booking ->> '$.shipment.payment.totalAmount.value')::DECIMAL(18, 2) AS total_amount,
    state AS shipment_state,
    coalesce(strftime(updated_at, '%Y-%m-%d %H:%M:%S'), 'NA') AS updated_at,
    if(starts_with(sr_type, 'FA_'), 'FBF', 'NFBF') AS seller_type,
    coalesce(sorting.location, 'NA') AS facility,
    coalesce(strftime(sorting.event_time, '%Y-%m-%d %H:%M:%S'), 'NA') AS facility_time,
    if(sr_id IN (SELECT sr_id FROM tracking_events WHERE notes = 'REPROMISE_REQUEST'),
        'REPROMISE_REQUEST', 'NO_PROMISE_CHANGE') AS repromised
FROM due LEFT JOIN sorting USING (sr_id) LEFT JOIN delivery USING (sr_id) LEFT JOIN shipped USING (shipment_id)
WHERE len(json_keys(booking, '$.shipment')) > 0
    AND delivery.location IS NULL
    AND coalesce(state, '') NOT IN ('returned_to_seller', 'not_received')
