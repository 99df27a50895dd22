-- uses: tick_calendar
WITH timely AS (
    SELECT network_id, zone_id, hour_start, if(isfinite(occupancy), occupancy, NULL) AS occupied
    FROM zone_readings JOIN tick_calendar USING (tick)
    WHERE epoch_us(received_at) <= epoch_us(ts + INTERVAL 6 HOUR)
    QUALIFY row_number() OVER (PARTITION BY network_id, zone_id, tick ORDER BY received_at DESC,
        occupied DESC NULLS LAST) = 1
), overloaded AS (
    SELECT timely.network_id, zone_id, hour_start, round(avg(occupied / nullif(capacity, 0)), 12) AS utilization
    FROM timely JOIN charging_zones USING (zone_id) GROUP BY 1, 2, 3 HAVING utilization > 0.8
)
SELECT *, avg(utilization) OVER (history ROWS 2 PRECEDING) AS mean_3h
FROM overloaded WINDOW history AS (PARTITION BY network_id, zone_id ORDER BY hour_start)
QUALIFY lag(hour_start, 2) OVER history = hour_start - INTERVAL 2 HOUR
