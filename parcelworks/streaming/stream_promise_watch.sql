WITH last_scans AS (
    SELECT DISTINCT ON (sr_id) sr_id, location AS last_hub, event_time AS last_hub_time
    FROM tracking_events
    WHERE status = 'InscannedAtFacility'
    ORDER BY created_at DESC, event_id DESC
)
SELECT sr_id, client_id, last_hub, last_hub_time,
    sr_id IN (SELECT sr_id FROM tracking_events WHERE notes = 'REPROMISE_REQUEST') AS repromised
FROM requests LEFT JOIN last_scans USING (sr_id)
WHERE service_completion_date::DATE = '2023-08-21' AND sr_id NOT IN (
    SELECT sr_id
    FROM tracking_events
    WHERE status IN ('InscannedAtDH', 'InScanAtHub', 'ShipmentOutForDelivery', 'ShipmentUndeliveredAttempted',
        'ShipmentDelivered', 'ShipmentRtoConfirmed', 'ShipmentRtoCompleted', 'ShipmentRvpCompleted', 'ShipmentLost',
        'PickupCancelled', 'PickupCancel')
)
