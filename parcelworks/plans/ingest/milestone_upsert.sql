WITH earliest AS (
    SELECT sr_id, status, min(event_time) AS overall,
        min(event_time) FILTER (created_at < '2023-08-21') AS stored, min(created_at) AS first_stored_at
    FROM tracking_events
    GROUP BY ALL
)
SELECT sr_id,
    min(overall) FILTER (status = 'PickupReceived') AS pickup_at,
    min(overall) FILTER (status = 'InscannedAtFacility') AS hub_at,
    min(overall) FILTER (status = 'InscannedAtDH') AS delivery_hub_at,
    min(overall) FILTER (status = 'ShipmentRtoConfirmed') AS rto_at,
    min(overall) FILTER (status = 'ShipmentDelivered') AS delivered_at,
    CASE
        WHEN min(first_stored_at) >= '2023-08-21' THEN 'inserted'
        WHEN bool_or(overall IS DISTINCT FROM stored AND status IN (
            'PickupReceived', 'InscannedAtFacility', 'InscannedAtDH', 'ShipmentRtoConfirmed', 'ShipmentDelivered'
        )) THEN 'updated'
        ELSE 'kept'
    END AS action
FROM earliest
GROUP BY sr_id
