-- uses: analytical_base, tariff_decisions
SELECT network_id, row_number() OVER (PARTITION BY network_id ORDER BY time_step) - 1 AS step, time_step, hour_of_day,
    day_of_week, is_peak_hour, u_pred, mean_utilization AS u_actual, queue_length_proxy AS q_pred,
    greatest(0, 10 * (mean_utilization - 0.5)) AS q_actual,
    avg(q_actual) OVER (PARTITION BY network_id) AS baseline_queue,
    if(total_volume > 0, total_volume, greatest(1, total_kwh / 9)) AS demand_volume
FROM analytical_base JOIN tariff_decisions USING (network_id, hour_of_day, day_of_week)
WHERE mean_utilization IS NOT NULL
