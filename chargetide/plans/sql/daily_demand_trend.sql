-- uses: convert_sessions
WITH dated AS (SELECT *, connected_at::DATE AS usage_date FROM convert_sessions WHERE connected_at IS NOT NULL),
dates AS (
    SELECT network_id, unnest(generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY))::DATE AS usage_date
    FROM dated GROUP BY network_id
), days AS (
    SELECT network_id, usage_date, count(session_id) AS sessions_count, coalesce(sum(kwh), 0) AS total_kwh,
        count(DISTINCT nullif(station_id, 'unknown')) AS active_stations
    FROM dates LEFT JOIN dated USING (network_id, usage_date) GROUP BY network_id, usage_date
)
SELECT *, avg(total_kwh) OVER (history ROWS 6 PRECEDING) AS kwh_7d_mean,
    100 * (sessions_count / nullif(lag(sessions_count, 7) OVER history, 0) - 1) AS week_change_pct
FROM days WINDOW history AS (PARTITION BY network_id ORDER BY usage_date)
