SELECT tracking_id, count(*) AS attempts, min(created_at) AS first_failed_at, max(id) AS last_id,
    last(reason ORDER BY id) AS reason,
    try_cast(last(client_request ORDER BY id) AS JSON) ->> 'client_name' AS client_name
FROM creation_failures ANTI JOIN tracking_index USING (tracking_id)
WHERE tracking_id IS NOT NULL
GROUP BY tracking_id
