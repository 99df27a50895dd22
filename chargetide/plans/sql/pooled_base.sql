-- uses: session_profile, zone_features, rolling_volume
WITH demand AS (
    SELECT hour_of_day, day_of_week, is_weekend, sum(sessions_count)::BIGINT AS sessions_count,
        sum(total_kwh) AS total_kwh
    FROM session_profile GROUP BY ALL
), peaks AS (
    SELECT hour_of_day, (sum(sessions_count) >= quantile_cont(sum(sessions_count)::DOUBLE, 0.75)
        OVER ())::INT AS is_peak_hour
    FROM demand GROUP BY hour_of_day
), ticks AS (
    SELECT tick, ts, 0.4 * avg(utilization) + 0.6 * quantile_cont(utilization, 0.9) AS u FROM zone_features
    GROUP BY tick, ts
), usual AS (
    SELECT hour(h) AS hour_of_day, isodow(h) - 1 AS day_of_week, round(avg(u), 9) AS mean_utilization
    FROM (SELECT date_trunc('hour', ts) AS h, avg(u) AS u FROM ticks GROUP BY ALL) GROUP BY ALL
), loads AS (
    SELECT hour(f.ts) AS hour_of_day, isodow(f.ts) - 1 AS day_of_week, coalesce(sum(f.volume), 0) AS total_volume,
        coalesce(avg(rolling_3h_volume), 0) AS rolling_3h_volume, avg(queue_length_proxy) AS queue_length_proxy,
        avg(occupancy_density) AS occupancy_density, coalesce(avg(capacity), 0) AS capacity,
        coalesce(avg(fast_count), 0) AS fast_count, coalesce(arg_min(cbd, zone_id) FILTER (cbd IS NOT NULL), 0) AS cbd,
        coalesce(arg_min(dynamic_pricing, zone_id) FILTER (dynamic_pricing IS NOT NULL), 0) AS dynamic_pricing
    FROM zone_features f JOIN rolling_volume USING (network_id, zone_id, tick) GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY hour_of_day, day_of_week) - 1 AS time_step, hour_of_day, day_of_week, is_weekend,
    is_peak_hour, sessions_count, total_kwh, total_kwh / sessions_count AS avg_kwh_per_session,
    15 * total_kwh AS base_revenue, mean_utilization, loads.* EXCLUDE (hour_of_day, day_of_week)
FROM demand JOIN peaks USING (hour_of_day)
JOIN usual USING (hour_of_day, day_of_week) JOIN loads USING (hour_of_day, day_of_week)
