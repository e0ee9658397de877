SELECT left(sha256(json_array('initial', kind, file_name, line, occurrence::VARCHAR)::VARCHAR), 32) AS command_id,
    line_id, 'POST' AS method, field[1] AS entity_key,
    to_json({
        shipments: {
            status: field[4], trackingId: field[1], statusLocation: '', receivedBy: 'string', remarks: '',
            creationDate: field[3], shipmentTimeStamp: sent_at, eventTimeStamp: sent_at, statusDescription: '',
            serviceRequestId: field[2]
        },
        parentSrId: field[2],
        clientId: 'oncall'
    })::VARCHAR AS body
FROM (
    SELECT *, string_split(line, ',') AS field, '2023-08-22T01:30:00+05:30' AS sent_at,
        row_number() OVER (PARTITION BY kind, file_name, line ORDER BY line_id) AS occurrence
    FROM input_lines
)
WHERE kind = 'backfill' AND field[1] <> '' AND field[4] <> '' AND regexp_full_match(field[2], '[0-9]{1,18}')
