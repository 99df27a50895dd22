-- uses: session_file_shapes, read_session_files
WITH good AS (
    SELECT file_id, count(*) AS n, count(*) FILTER (station_id = 'unknown') AS unnamed FROM read_session_files
    GROUP BY ALL
)
SELECT file_id, network_id, shape, coalesce(len(records), 0) AS all_records, coalesce(n, 0) AS good_records,
    all_records - good_records AS bad_records, coalesce(unnamed, 0) AS unknown_stations,
    body IS NOT NULL AND file_id > min(file_id) OVER (PARTITION BY network_id, body) AS is_resent
FROM session_file_shapes LEFT JOIN good USING (file_id)
