-- uses: current_readings, tick_calendar
SELECT network_id, zone_id, tick, ts, volume,
    avg(volume) OVER (PARTITION BY network_id, zone_id ORDER BY ts, tick ROWS 35 PRECEDING) AS rolling_3h_volume
FROM current_readings JOIN tick_calendar USING (tick)
