-- uses: convert_sessions
WITH hours AS (
    SELECT network_id, hour(connected_at)::INT AS hour_of_day, count(*) AS sessions_count
    FROM convert_sessions WHERE connected_at IS NOT NULL GROUP BY ALL
)
SELECT *, quantile_cont(sessions_count::DOUBLE, 0.75) OVER (PARTITION BY network_id) AS threshold,
    (sessions_count >= threshold)::INT AS is_peak_hour
FROM hours
