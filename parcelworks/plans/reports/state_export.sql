WITH listed AS (
    SELECT DISTINCT split_part(line, ',', 1) AS tracking_id
    FROM input_lines
    WHERE kind = 'ids' AND split_part(line, ',', 1) NOT IN ('', 'tracking_id')
)
SELECT tracking_id, coalesce(state, 'N/A') AS state FROM shipments JOIN listed USING (tracking_id)
