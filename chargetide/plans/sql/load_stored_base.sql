-- uses: analytical_base
WITH filled AS (
    SELECT *, last_value(mean_utilization IGNORE NULLS) OVER (PARTITION BY network_id ORDER BY time_step) AS known
    FROM analytical_base
)
SELECT network_id, time_step, hour_of_day, day_of_week, is_peak_hour, known AS mean_utilization,
    filled.mean_utilization IS NULL AND known IS NOT NULL AS was_filled,
    CASE WHEN round(total_kwh, 9) > 0 THEN base_revenue / total_kwh ELSE 0 END AS revenue_per_kwh,
    base_revenue / sessions_count AS revenue_per_session, total_kwh / sessions_count AS kwh_per_session
FROM filled
