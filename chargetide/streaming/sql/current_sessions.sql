-- uses: read_session_files
SELECT r.network_id, session_id, file_id, station_id, connected_at, disconnected_at, kwh
FROM read_session_files r JOIN session_files USING (file_id)
QUALIFY row_number() OVER (PARTITION BY r.network_id, session_id ORDER BY received_at DESC, file_id DESC,
    record_no DESC) = 1
