-- uses: analytical_base
SELECT network_id,
    avg(sessions_count) FILTER (is_peak_hour = 1) AS peak_sessions,
    avg(sessions_count) FILTER (is_peak_hour = 0) AS offpeak_sessions,
    avg(mean_utilization) FILTER (is_peak_hour = 1) AS peak_utilization,
    avg(mean_utilization) FILTER (is_peak_hour = 0) AS offpeak_utilization,
    avg(base_revenue) FILTER (is_peak_hour = 1) AS peak_revenue,
    avg(base_revenue) FILTER (is_peak_hour = 0) AS offpeak_revenue,
    100 * (peak_sessions / offpeak_sessions - 1) AS session_uplift_pct, 100 * avg(is_peak_hour) AS peak_slot_pct,
    100 * sum(sessions_count * is_peak_hour) / sum(sessions_count) AS peak_session_pct
FROM analytical_base GROUP BY network_id
