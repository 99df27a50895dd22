-- uses: read_zone_matrices
WITH winners AS (
    SELECT cell.* FROM read_zone_matrices cell JOIN matrix_files USING (file_id)
    WHERE cell.matrix_kind IN ('occupancy', 'volume')
    QUALIFY row_number() OVER (PARTITION BY cell.network_id, zone_id, tick, cell.matrix_kind
        ORDER BY received_at DESC, file_id DESC, reading DESC NULLS LAST) = 1
)
SELECT network_id, zone_id, tick, max(reading) FILTER (matrix_kind = 'occupancy') AS occupancy,
    max(reading) FILTER (matrix_kind = 'volume') AS volume
FROM winners GROUP BY ALL
