-- uses: zone_hourly_load
SELECT (now.network_id, now.zone_id) AS series, now.network_id, now.zone_id,
    row_number() OVER (PARTITION BY now.network_id, now.zone_id ORDER BY now.hour_start) - 1 AS step,
    now.utilization AS u_actual, least(greatest(earlier.utilization, 0), 1) AS u_pred,
    if(now.total_volume > 0, now.total_volume, 1) AS demand_volume, greatest(0, 10 * (u_actual - 0.5)) AS q_actual,
    avg(q_actual) OVER (PARTITION BY now.network_id, now.zone_id) AS baseline_queue,
    CASE WHEN u_pred > 0.48 THEN 'surge' WHEN u_pred < 0.36 THEN 'discount' ELSE 'neutral' END AS regime,
    0.25::DOUBLE AS epsilon, 4::DOUBLE AS alpha, 4::DOUBLE AS beta,
    NULL::DOUBLE AS delta_epsilon, NULL::DOUBLE AS delta_alpha, NULL::DOUBLE AS delta_beta
FROM zone_hourly_load now
JOIN zone_hourly_load earlier ON now.network_id = earlier.network_id AND now.zone_id = earlier.zone_id
    AND now.hour_start = earlier.hour_start + INTERVAL 24 HOUR
WHERE now.utilization IS NOT NULL AND earlier.utilization IS NOT NULL
