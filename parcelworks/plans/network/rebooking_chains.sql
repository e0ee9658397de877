WITH RECURSIVE chains AS (
    SELECT sr_id, sr_id AS root_sr_id, 0::BIGINT AS depth, created_at AS first_booked_at
    FROM requests
    WHERE parent_sr_id IS NULL OR parent_sr_id = sr_id OR parent_sr_id NOT IN (SELECT sr_id FROM requests)
    UNION ALL
    SELECT r.sr_id, root_sr_id, depth + 1, first_booked_at
    FROM chains c JOIN requests r ON r.parent_sr_id = c.sr_id AND r.sr_id <> c.sr_id
)
SELECT sr_id, root_sr_id, depth, first_booked_at, root_sr_id IS NULL AS in_cycle
FROM requests LEFT JOIN chains USING (sr_id)
