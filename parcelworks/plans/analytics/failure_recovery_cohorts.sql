WITH failed AS (
    SELECT tracking_id, min(created_at) AS first_failed_at, count(*) AS tries
    FROM creation_failures
    WHERE tracking_id IS NOT NULL
    GROUP BY tracking_id
)
SELECT first_failed_at::DATE AS first_day, count(*) AS failed_ids, sum(tries)::BIGINT AS attempts,
    count(sr_id) AS recovered_ids, count(sr_id) / count(*) AS recovery_rate,
    avg(epoch(created_at - first_failed_at) / 3600) FILTER (created_at >= first_failed_at) AS mean_wait_hours
FROM failed LEFT JOIN tracking_index USING (tracking_id) LEFT JOIN requests USING (sr_id)
GROUP BY first_day
