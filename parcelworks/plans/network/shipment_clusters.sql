WITH RECURSIVE links AS (
    SELECT a.id, b.id AS other FROM shipments a JOIN shipments b USING (tracking_id) WHERE tracking_id <> ''
    UNION
    SELECT a.id, b.id FROM shipments a JOIN shipments b USING (merchant_reference_id) WHERE merchant_reference_id <> ''
), reachable AS (
    SELECT id AS shipment_id, id FROM shipments
    UNION
    SELECT shipment_id, other FROM reachable JOIN links USING (id)
)
SELECT shipment_id, min(id) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY shipment_id
