WITH listed AS (
    SELECT DISTINCT split_part(line, ',', 1) AS tracking_id
    FROM input_lines
    WHERE kind = 'ids' AND split_part(line, ',', 1) NOT IN ('', 'tracking_id')
), services AS (
    SELECT tracking_id AS listed_id,
        unnest(try_cast(client_request AS JSON) -> '$.services[*]') AS service,
        unnest([true]) AS kept_if_empty
    FROM creation_failures JOIN listed USING (tracking_id)
    WHERE id IN (SELECT min(id) FROM creation_failures WHERE day = '2023-08-20' GROUP BY tracking_id)
), details AS (
    SELECT listed_id, service, unnest(service -> '$.service_details[*]') AS detail, unnest([true]) AS kept_if_empty
    FROM services
)
SELECT listed_id,
    detail ->> '$.shipment.tracking_id' AS tracking_id,
    service ->> 'service_code' AS service_code,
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
