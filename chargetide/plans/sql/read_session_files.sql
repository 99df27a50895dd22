-- uses: session_file_members, time_texts = file_time_texts, parsed_instants
SELECT file_id, record_no, network_id, id ->> '$' AS session_id,
    CASE WHEN json_type(station) = 'VARCHAR' THEN station ->> '$' ELSE 'unknown' END AS station_id,
    a.instant AS connected_at, b.instant AS disconnected_at, try_cast(energy AS DOUBLE) AS kwh
FROM session_file_members
LEFT JOIN parsed_instants a ON a.text = began
LEFT JOIN parsed_instants b ON b.text = ended
WHERE json_type(id) = 'VARCHAR' AND list_has_all(names, ['connectionTime', 'disconnectTime'])
    AND (began IS NULL OR a.instant IS NOT NULL) AND (ended IS NULL OR b.instant IS NOT NULL)
    AND regexp_full_match(energy, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(kwh)
