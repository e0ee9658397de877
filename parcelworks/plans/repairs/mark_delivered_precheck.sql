WITH listed AS (
    SELECT DISTINCT split_part(line, ',', 1) AS tracking_id
    FROM input_lines
    WHERE kind = 'ids' AND split_part(line, ',', 1) NOT IN ('', 'tracking_id')
), counted AS (
    SELECT tracking_id, count(id) AS shipment_count, if(count(id) = 1, min(state), NULL) AS state
    FROM listed LEFT JOIN shipments USING (tracking_id)
    GROUP BY tracking_id
)
SELECT *,
    CASE
        WHEN shipment_count = 0 THEN 'unknown'
        WHEN shipment_count > 1 THEN 'ambiguous'
        WHEN lower(state) = 'delivered' THEN 'already_delivered'
        WHEN lower(state) IN ('pickup_cancelled', 'lost', 'rto_confirmed', 'returned_to_seller', 'not_received')
            THEN 'closed'
        WHEN lower(state) IN ('dispatched', 'out_for_delivery', 'undelivered_attempted') THEN 'ready'
        ELSE 'not_dispatched'
    END AS verdict
FROM counted
