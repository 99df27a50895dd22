-- uses: analytical_base
SELECT network_id, count(*) AS total_records, sum(sessions_count)::BIGINT AS total_sessions,
    sum(b.total_kwh) AS total_kwh,
    sum(base_revenue) AS total_revenue, avg(sessions_count) AS mean_sessions, avg(b.total_kwh) AS mean_kwh,
    avg(base_revenue) AS mean_revenue, avg(b.total_kwh / sessions_count) AS mean_kwh_per_session,
    avg(base_revenue / sessions_count) AS mean_revenue_per_session, avg(mean_utilization) AS utilization_mean,
    stddev_samp(mean_utilization) AS utilization_std, min(mean_utilization) AS utilization_min,
    max(mean_utilization) AS utilization_max,
    count(*) FILTER (mean_utilization > 0 AND mean_utilization <= 0.3) AS discount_slots,
    count(*) FILTER (mean_utilization > 0.3 AND mean_utilization <= 0.8) AS neutral_slots,
    count(*) FILTER (mean_utilization > 0.8 AND mean_utilization <= 1) AS surge_slots,
    coalesce(list_sort(list(DISTINCT hour_of_day) FILTER (is_peak_hour = 1)), []) AS peak_hours,
    len(peak_hours)::INT AS peak_hour_count
FROM analytical_base b GROUP BY network_id
