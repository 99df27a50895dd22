-- uses: convert_sessions
WITH zoned AS (
    SELECT network_id, kwh, connected_at,
        CASE WHEN time_zone IN (SELECT name FROM pg_timezone_names()) THEN time_zone ELSE 'UTC' END AS used_zone
    FROM convert_sessions LEFT JOIN networks USING (network_id) WHERE connected_at IS NOT NULL
), slots AS (
    SELECT network_id, used_zone, hour(clock)::INT AS hour_of_day, (isodow(clock) - 1)::INT AS day_of_week,
        count(*) AS sessions_count, sum(kwh) AS total_kwh
    FROM (SELECT *, timezone(used_zone, timezone('UTC', connected_at)) AS clock FROM zoned) GROUP BY ALL
), hours AS (
    SELECT network_id, hour_of_day,
        (sum(sessions_count) >= quantile_cont(sum(sessions_count)::DOUBLE, 0.75)
            OVER (PARTITION BY network_id))::INT AS is_peak_hour
    FROM slots GROUP BY network_id, hour_of_day
)
SELECT network_id, hour_of_day, day_of_week, (day_of_week >= 5)::INT AS is_weekend, is_peak_hour, sessions_count,
    total_kwh, total_kwh / sessions_count AS avg_kwh_per_session, 15 * total_kwh AS base_revenue, used_zone AS time_zone
FROM slots JOIN hours USING (network_id, hour_of_day)
