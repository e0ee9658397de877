SELECT client_id, count(*) AS stuck_count
FROM requests
WHERE status = 'SentToShipping' AND created_at::DATE BETWEEN '2023-08-14' AND '2023-08-20'
GROUP BY client_id
