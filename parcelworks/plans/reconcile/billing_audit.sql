WITH booked AS (
    SELECT sr_id, client_id,
        make_date(year(created_at), month(created_at), if(day(created_at) <= 15, 1, 16)) AS period_start,
        string_split(body, '"name":"vendor_tracking_id","type":"string","value":"') AS parts,
        if(len(parts) > 1, split_part(parts[-1], '"', 1), NULL) AS tracking_id,
        sr_id IN (SELECT sr_id FROM tracking_events) AS moved
    FROM requests LEFT JOIN request_blobs USING (sr_id)
    WHERE client_id <> 'C0' AND sr_type IN ('NONFA_FORWARD_LARGE', 'NONFA_RVP_LARGE')
)
SELECT sr_id, client_id, period_start, b.tracking_id,
    CASE
        WHEN NOT moved THEN 'no_event'
        WHEN b.tracking_id IS NULL THEN 'no_tracking_id'
        WHEN EXISTS (
            FROM booked o
            WHERE o.moved AND o.tracking_id = b.tracking_id AND o.period_start = b.period_start AND o.sr_id < b.sr_id
        ) THEN 'merged'
        WHEN EXISTS (
            FROM booked o WHERE o.moved AND o.tracking_id = b.tracking_id AND o.period_start < b.period_start
        ) THEN 'billed_before'
        WHEN json_type(try_cast(body AS JSON), '$.payload.serviceRequest') IS DISTINCT FROM 'OBJECT' THEN 'no_details'
        ELSE 'ok'
    END AS verdict
FROM booked b LEFT JOIN track_documents USING (tracking_id)
