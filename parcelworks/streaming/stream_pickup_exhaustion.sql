SELECT shipment_id, merchant_code, if(merchant_code IN ('M2', 'M3'), 10, 5) AS attempt_limit, count(*) AS attempts,
    list_sort(list(h.created_at))[attempt_limit] AS reached_at
FROM status_history h JOIN shipments ON id = shipment_id
WHERE new_status = 'pickup_reattempt' AND merchant_code NOT IN ('M0', 'M4', 'M5', 'M6')
GROUP BY shipment_id, merchant_code
HAVING attempts >= attempt_limit
