WITH attempts AS (
    SELECT merchant_code, row_number() OVER (PARTITION BY id)::INTEGER AS attempt_limit,
        id IN (SELECT shipment_id FROM status_history WHERE new_status = 'pickup_done') AS done
    FROM shipments JOIN status_history ON shipment_id = id
    WHERE new_status = 'pickup_reattempt'
)
SELECT merchant_code, attempt_limit, count(*) AS reached, count(*) FILTER (done) AS picked_up,
    picked_up / reached AS pickup_rate
FROM attempts
WHERE attempt_limit <= 15
GROUP BY merchant_code, attempt_limit
