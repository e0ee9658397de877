SELECT sr_id, status,
    if(sr_type IN ('FA_FORWARD', 'NONFA_FORWARD', 'FAST_FORWARD', 'NONFA_FORWARD_LARGE', 'GROCERY'),
        'FORWARD', 'REVERSE') AS direction,
    CASE status
        WHEN 'OutForPickupEvent' THEN if(direction = 'REVERSE', 'out_for_pickup', 'pickup_out_for_pickup')
        WHEN 'InScanAtHub' THEN if(direction = 'REVERSE', 'return_received', 'received')
        WHEN 'PickupRescheduledEvent' THEN 'pickup_reattempt'
        WHEN 'PickupReceived' THEN 'shipment_pickup_complete'
        WHEN 'PickupCancelled' THEN 'pickup_cancelled'
        WHEN 'PickupCancel' THEN 'pickup_cancelled'
        WHEN 'InscannedAtDH' THEN 'received_at_dh'
        WHEN 'ShipmentOutForDelivery' THEN 'shipment_out_for_delivery'
        WHEN 'ShipmentUndeliveredAttempted' THEN 'shipment_undelivered_attempted'
        WHEN 'ShipmentDelivered' THEN 'shipment_delivered'
        WHEN 'ShipmentLost' THEN 'shipment_lost'
        WHEN 'ShipmentRtoConfirmed' THEN 'shipment_rto_confirmed'
        WHEN 'ShipmentRtoCompleted' THEN 'shipment_rto_completed'
        WHEN 'RtoCancelled' THEN 'shipment_rto_cancelled'
        WHEN 'NotPickedAttemptedEvent' THEN 'pickup_not_picked_attempted'
        WHEN 'NotPickedNotAttemptedEvent' THEN 'pickup_not_picked_unattempted'
        WHEN 'PickedComplete' THEN 'pickup_done'
        WHEN 'ReturnOutForDelivery' THEN 'return_out_for_delivery'
        WHEN 'ReturnUndeliveredAttempted' THEN 'return_undelivered_attempted'
        WHEN 'ShipmentRvpCompleted' THEN 'return_delivered'
        ELSE 'Created'
    END AS normalized_status
FROM requests
