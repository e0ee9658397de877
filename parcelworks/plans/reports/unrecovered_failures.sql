WITH lost AS (
    SELECT *, try_cast(client_request AS JSON) AS request
    FROM creation_failures
    WHERE id IN (SELECT max(id) FROM creation_failures WHERE day = '2023-08-20' GROUP BY tracking_id)
        AND tracking_id NOT IN (SELECT tracking_id FROM tracking_index)
), services AS (
    SELECT *, unnest(request -> '$.services[*]') AS service FROM lost WHERE (request ->> 'client_name') = 'C1'
), details AS (
    SELECT *, unnest(service -> '$.service_details[*]') AS detail FROM services
)
SELECT tracking_id, 'serviceability failure' AS reason, reason AS description, created_at AS event_date,
    service ->> 'service_code' AS shipment_type,
    detail ->> 'service_leg' AS service_leg,
    detail ->> '$.shipment.client_reference_id' AS client_reference_id,
    if((route ->> 'fulfillment_type') = 'fbf',
        route ->> '$.source.location_code', route ->> '$.source.seller_location_id') AS source_location_code,
    route ->> '$.source.address.pincode' AS source_pincode,
    if((detail ->> 'service_leg') = 'FORWARD',
        route ->> '$.destination.address.pincode', route ->> '$.destination.location_code') AS destination_pincode,
    if((route ->> 'fulfillment_type') = 'fbf',
        route ->> '$.return_location.location_code',
        route ->> '$.return_location.seller_location_id') AS return_location_code,
    route ->> '$.return_location.address.pincode' AS return_pincode
FROM (SELECT *, detail -> 'service_data' AS route FROM details)
WHERE (detail ->> '$.shipment.tracking_id') = tracking_id
