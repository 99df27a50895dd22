WITH cleaned AS (
    SELECT network_id, zone_id, tick, CASE WHEN isfinite(occupancy) THEN occupancy END AS occupancy,
        CASE WHEN isfinite(volume) THEN volume END AS volume, make_timestamp(epoch_us(received_at)) AS received_at
    FROM zone_readings
)
SELECT * FROM cleaned
QUALIFY row_number() OVER (PARTITION BY network_id, zone_id, tick
    ORDER BY received_at DESC, occupancy DESC NULLS LAST, volume DESC NULLS LAST) = 1
