WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY created_at, history_id) AS row_no,
        row_number() OVER (PARTITION BY shipment_id, new_status ORDER BY created_at, history_id) AS state_row_no
    FROM status_history
    WHERE new_status IS NOT NULL
), periods AS (
    SELECT shipment_id, new_status AS state, min(row_no) AS first_row, min(created_at) AS valid_from,
        count(*) AS log_rows
    FROM numbered
    GROUP BY shipment_id, new_status, row_no - state_row_no
)
SELECT shipment_id, row_number() OVER in_order AS period_no, state, valid_from,
    lead(valid_from) OVER in_order AS valid_to, log_rows
FROM periods
WINDOW in_order AS (PARTITION BY shipment_id ORDER BY first_row)
