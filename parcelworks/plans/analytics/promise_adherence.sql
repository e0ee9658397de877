WITH promised AS (
    SELECT client_id, service_completion_date AS promise, (
        SELECT min(event_time)
        FROM tracking_events e
        WHERE e.sr_id = r.sr_id AND e.status IN ('ShipmentDelivered', 'ShipmentRvpCompleted')
    ) AS completed
    FROM requests r
    WHERE service_completion_date < '2023-08-21'
        AND lower(coalesce(status, '')) NOT IN ('pickupcancelled', 'pickupcancel')
), daily AS (
    SELECT client_id, promise::DATE AS promise_day, count(*) AS due, count(*) FILTER (completed <= promise) AS on_time,
        count(*) FILTER (completed > promise) AS late, count(*) FILTER (completed IS NULL) AS not_completed
    FROM promised
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(w.on_time) / sum(w.due)
    FROM daily w
    WHERE w.client_id IS NOT DISTINCT FROM d.client_id AND w.promise_day BETWEEN d.promise_day - 6 AND d.promise_day
) AS week_rate
FROM daily d
