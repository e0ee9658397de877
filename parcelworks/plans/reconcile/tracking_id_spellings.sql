SELECT translate(regexp_replace(tracking_id, '^ +| +$', '', 'g'),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS canonical_id,
    list_sort(list(DISTINCT tracking_id)) AS spellings,
    count(*) AS row_count
FROM (
    SELECT tracking_id FROM shipments
    UNION ALL SELECT tracking_id FROM route_events
    UNION ALL SELECT tracking_id FROM tracking_index
)
GROUP BY canonical_id
HAVING canonical_id <> '' AND count(DISTINCT tracking_id) > 1
