-- uses: convert_sessions, session_peak_hours
SELECT s.network_id, hour_of_day, (isodow(connected_at) - 1)::INT AS day_of_week,
    (isodow(connected_at) > 5)::INT AS is_weekend, is_peak_hour, count(*) AS sessions_count,
    sum(kwh) AS total_kwh, avg(kwh) AS avg_kwh_per_session, 15 * sum(kwh) AS base_revenue
FROM convert_sessions s JOIN session_peak_hours p ON s.network_id = p.network_id AND hour(connected_at) = hour_of_day
GROUP BY ALL
