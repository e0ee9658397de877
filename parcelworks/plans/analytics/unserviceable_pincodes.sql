WITH details AS (
    SELECT tracking_id, try_cast(client_request AS JSON) ->> 'client_name' AS client_name,
        unnest(try_cast(client_request AS JSON) -> '$.services[*].service_details[*]') AS detail
    FROM creation_failures
    WHERE id IN (SELECT max(id) FROM creation_failures WHERE tracking_id IS NOT NULL GROUP BY tracking_id)
        AND tracking_id NOT IN (SELECT tracking_id FROM tracking_index)
), losses AS (
    SELECT client_name, detail ->> '$.service_data.destination.address.pincode' AS pincode,
        count(DISTINCT tracking_id) AS lost_ids,
        count(DISTINCT detail ->> '$.service_data.source.address.pincode') AS source_pincodes
    FROM details
    WHERE (detail ->> 'service_leg') = 'FORWARD'
    GROUP BY ALL
)
SELECT client_name, row_number() OVER (PARTITION BY client_name ORDER BY lost_ids DESC, pincode)::INTEGER AS place,
    pincode, lost_ids, source_pincodes
FROM losses
WHERE client_name IS NOT NULL AND pincode IS NOT NULL
QUALIFY place <= 10
