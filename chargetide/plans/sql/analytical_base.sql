-- uses: session_profile, utilization_profile, volume_profile, occupancy_profile
SELECT network_id, row_number() OVER (PARTITION BY network_id ORDER BY hour_of_day, day_of_week) - 1 AS time_step,
    hour_of_day, day_of_week, is_weekend, is_peak_hour, sessions_count, total_kwh, avg_kwh_per_session, base_revenue,
    mean_utilization, total_volume, coalesce(rolling_3h_volume, 0) AS rolling_3h_volume, queue_length_proxy,
    occupancy_density, coalesce(capacity, 0) AS capacity, coalesce(fast_count, 0) AS fast_count,
    coalesce(cbd, 0) AS cbd, coalesce(dynamic_pricing, 0) AS dynamic_pricing
FROM session_profile
JOIN utilization_profile USING (network_id, hour_of_day, day_of_week)
JOIN volume_profile USING (network_id, hour_of_day, day_of_week)
JOIN occupancy_profile USING (network_id, hour_of_day, day_of_week)
