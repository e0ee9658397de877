SELECT day, left(group_id, 3) AS prefix, status_word, count(*) AS messages, count(DISTINCT group_id) AS tracking_ids,
    max(created_at) AS last_sent_at
FROM (
    SELECT *, unnest(['pickup_done', 'pickup_cancelled', 'shipment_dispatched', 'shipment_delivered']) AS status_word
    FROM outbound_messages
)
WHERE contains(group_id || ',' || message, status_word)
GROUP BY ALL
