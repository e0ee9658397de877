WITH listed AS (
    SELECT DISTINCT split_part(line, ',', 1) AS tracking_id
    FROM input_lines
    WHERE kind = 'ids' AND split_part(line, ',', 1) NOT IN ('', 'tracking_id')
), answers AS (
    SELECT line_id, try_cast(split_part(line, chr(9), 1) AS BIGINT) AS sr_id,
        (try_cast(line[strpos(line, chr(9)) + 1:] AS JSON) -> 'isSuccessful')::VARCHAR AS answer
    FROM input_lines
    WHERE kind = 'reply' AND regexp_matches(line, '^[0-9]{1,18}\t')
)
SELECT tracking_id, sr_id,
    CASE
        WHEN sr_id IS NULL THEN 'not_found'
        WHEN count(line_id) = 0 THEN 'pending'
        WHEN last(answer ORDER BY line_id) = 'true' THEN 'ok'
        WHEN last(answer ORDER BY line_id) = 'false' THEN 'rejected'
        ELSE 'bad_response'
    END AS outcome,
    count(line_id) AS replies
FROM listed LEFT JOIN tracking_index USING (tracking_id) LEFT JOIN answers USING (sr_id)
GROUP BY tracking_id, sr_id
