SELECT location, date_trunc('hour', event_time) AS hour_start,
    count(DISTINCT (sr_id, event_time)) AS scans, count(DISTINCT sr_id) AS parcels
FROM tracking_events
WHERE status IN ('InscannedAtFacility', 'InscannedAtDH', 'InScanAtHub')
    AND location IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
