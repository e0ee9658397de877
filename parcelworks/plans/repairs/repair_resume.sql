WITH answers AS (
    SELECT line_id, try_cast(split_part(line, chr(9), 1) AS BIGINT) AS sr_id,
        (try_cast(line[strpos(line, chr(9)) + 1:] AS JSON) -> 'isSuccessful')::VARCHAR AS answer
    FROM input_lines
    WHERE kind = 'reply' AND regexp_matches(line, '^[0-9]{1,18}\t')
), listed AS (
    SELECT sr_id, arg_min(tracking_id, line_id) AS tracking_id, min(line_id) AS first_line_id
    FROM input_lines JOIN tracking_index ON tracking_id = split_part(line, ',', 1)
    WHERE kind = 'ids' AND tracking_id NOT IN ('', 'tracking_id')
    GROUP BY sr_id
)
SELECT *, (SELECT count(*) FROM answers WHERE sr_id = listed.sr_id) AS earlier_tries,
    row_number() OVER (ORDER BY first_line_id) AS send_order
FROM listed
WHERE sr_id NOT IN (SELECT sr_id FROM answers WHERE answer = 'true')
