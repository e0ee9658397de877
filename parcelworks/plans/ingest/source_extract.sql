SELECT id, tracking_id, merchant_reference_id, vendor_id, state, coalesce(updated_at, created_at) AS changed_at
FROM shipments
WHERE changed_at >= '2023-08-01' AND changed_at < '2023-08-21'
