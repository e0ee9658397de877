WITH templated AS (
    SELECT tracking_id, day, sr_id,
        regexp_replace(lower(coalesce(reason, '')), '[0-9]+', '#', 'g') AS without_numbers,
        trim(regexp_replace(without_numbers, '[ \t\r\n]+', ' ', 'g'), ' ') AS template
    FROM creation_failures LEFT JOIN tracking_index USING (tracking_id)
)
SELECT template, count(*) AS attempts, count(DISTINCT tracking_id) AS failed_ids,
    count(DISTINCT tracking_id) FILTER (sr_id IS NULL) AS unrecovered_ids,
    first(day ORDER BY that_day DESC, day) AS peak_day
FROM (SELECT *, count(*) OVER (PARTITION BY template, day) AS that_day FROM templated)
GROUP BY template
