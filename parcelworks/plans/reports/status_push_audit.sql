SELECT group_id AS tracking_id, message AS payload,
    regexp_matches(group_id || ',' || message, 'pickup_done|pickup_cancelled|shipment_dispatched|shipment_delivered')
        IS TRUE AS matched
FROM outbound_messages
WHERE day = '2023-08-21' AND starts_with(group_id, 'AAA')
