WITH waiting AS (
    SELECT s.id, merchant_reference_id, tracking_id, merchant_code, updated_at, count(*) AS attempts
    FROM shipments s JOIN status_history h ON h.shipment_id = s.id AND h.new_status = 'pickup_reattempt'
    WHERE state IN ('pickup_reattempt', 'pickup_out_for_pickup') AND flags IN (0, 16)
    GROUP BY ALL
), exhausted AS (
    SELECT *, if(merchant_code = 'M1', 'detailed', 'default') AS policy_class
    FROM waiting
    WHERE merchant_code NOT IN ('M0', 'M2', 'M3', 'M4', 'M5', 'M6') AND updated_at >= '2023-08-01' AND attempts >= 5
    UNION ALL
    SELECT *, 'lenient'
    FROM waiting
    WHERE merchant_code IN ('M2', 'M3') AND updated_at >= '2023-08-11' AND attempts >= 10
), commands AS (
    SELECT 'POST' AS method, merchant_reference_id AS entity_key, merchant_reference_id,
        json_object('merchant_reference_id', merchant_reference_id, 'reason', 'attempts_exhausted')::VARCHAR AS body
    FROM exhausted
    UNION
    SELECT 'PUT', tracking_id, merchant_reference_id,
        json_object('request_details', [{
            tracking_id: tracking_id, merchant_reference_id: merchant_reference_id, reason: 'Pickup reattempts exceeded'
        }])::VARCHAR
    FROM exhausted
    WHERE merchant_code = 'M1' AND tracking_id IS NOT NULL
)
SELECT left(sha256(json_array('return', method, entity_key, merchant_reference_id)::VARCHAR), 32) AS command_id, *
FROM commands
WHERE merchant_reference_id <> ''
