SELECT day, group_id AS tracking_id, count(*) AS messages
FROM outbound_messages
WHERE group_id IS NOT NULL
GROUP BY ALL
