-- uses: current_readings, tick_calendar
SELECT r.network_id, zone_id, tick, ts, occupancy, volume, capacity, fast_count, area, cbd, dynamic_pricing,
    occupancy / nullif(capacity, 0) AS utilization, greatest(coalesce(utilization, 0) - 1, 0) AS queue_length_proxy,
    coalesce(occupancy / nullif(area, 0), 0) AS occupancy_density
FROM current_readings r LEFT JOIN charging_zones USING (zone_id) LEFT JOIN tick_calendar USING (tick)
