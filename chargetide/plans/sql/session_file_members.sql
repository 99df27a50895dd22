-- uses: session_file_shapes
-- The five members of every delivered record; of repeated names, the last.
WITH records AS (
    SELECT file_id, network_id, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
    FROM session_file_shapes
), members AS (
    SELECT *, list_reverse(json_keys(record)) AS names, list_reverse(json_extract(record, '$.*')) AS contents
    FROM records
)
SELECT file_id, record_no, network_id, names,
    contents[list_position(names, 'sessionID')] AS id, contents[list_position(names, 'stationID')] AS station,
    contents[list_position(names, 'connectionTime')] ->> '$' AS began,
    contents[list_position(names, 'disconnectTime')] ->> '$' AS ended,
    trim(contents[list_position(names, 'kWhDelivered')] ->> '$', ' ') AS energy
FROM members
