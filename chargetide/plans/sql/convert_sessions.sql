-- uses: time_texts = export_time_texts, parsed_instants
SELECT network_id, session_id, coalesce(station_id, 'unknown') AS station_id,
    began.instant AS connected_at, ended.instant AS disconnected_at,
    CASE WHEN isfinite(kwh_delivered) THEN kwh_delivered ELSE 0 END AS kwh
FROM charging_sessions
LEFT JOIN parsed_instants began ON began.text = connection_time
LEFT JOIN parsed_instants ended ON ended.text = disconnect_time
WHERE session_id IS NOT NULL
