WITH unfinished AS (
    SELECT sr_id, client_id, lower(r.status) AS status, greatest(r.created_at, max(e.created_at)) AS active_at,
        epoch(TIMESTAMP '2023-08-21 20:00:00' - active_at) / 3600 AS idle
    FROM requests r LEFT JOIN tracking_events e USING (sr_id)
    WHERE lower(coalesce(r.status, '')) NOT IN ('shipmentdelivered', 'shipmentrvpcompleted', 'shipmentrtocompleted',
        'shipmentlost', 'pickupcancelled', 'pickupcancel')
    GROUP BY sr_id, client_id, r.status, r.created_at
)
SELECT client_id, status,
    count(*) FILTER (idle < 24) AS under_1_day,
    count(*) FILTER (idle >= 24 AND idle < 72) AS under_3_days,
    count(*) FILTER (idle >= 72 AND idle < 168) AS under_7_days,
    count(*) FILTER (idle >= 168) AS older,
    first(sr_id ORDER BY active_at, sr_id) AS oldest_sr_id
FROM unfinished
GROUP BY ALL
