-- uses: convert_sessions, tariff_decisions
SELECT s.network_id, station_id, count(*) AS sessions_count, count(p_new) AS priced_sessions, sum(kwh) AS total_kwh,
    15 * sum(kwh) AS flat_revenue, sum(coalesce(p_new, 15) * kwh) AS dynamic_revenue,
    avg(coalesce(p_new, 15) * kwh) AS revenue_per_session
FROM convert_sessions s
LEFT JOIN tariff_decisions d
    ON s.network_id = d.network_id AND hour(connected_at) = hour_of_day AND isodow(connected_at) - 1 = day_of_week
GROUP BY ALL
