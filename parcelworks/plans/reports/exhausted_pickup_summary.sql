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
)
SELECT rule_name, count(id) AS shipment_count, count(DISTINCT merchant_reference_id) AS reference_count,
    count(id) = 0 AS is_empty
FROM (VALUES ('default'), ('detailed'), ('lenient'), ('all')) AS rules (rule_name)
    LEFT JOIN exhausted ON rule_name IN (policy_class, 'all') OR (rule_name = 'default' AND policy_class = 'detailed')
GROUP BY rule_name
