-- uses: convert_sessions
WITH days AS (
    SELECT *, unnest(generate_series(connected_at::DATE, disconnected_at - INTERVAL 1 MICROSECOND,
        INTERVAL 1 DAY)) AS midnight
    FROM convert_sessions WHERE disconnected_at > connected_at AND station_id <> 'unknown'
), pieces AS (
    SELECT network_id, station_id, midnight::DATE AS usage_date, epoch_us(greatest(connected_at, midnight)) AS began,
        epoch_us(least(disconnected_at, midnight + INTERVAL 1 DAY)) AS ended,
        kwh * (ended - began) / (epoch_us(disconnected_at) - epoch_us(connected_at)) AS energy
    FROM days
), covered AS (
    SELECT *, list(ended) OVER (PARTITION BY network_id, station_id, usage_date ORDER BY began, ended
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_ends
    FROM pieces
)
SELECT network_id, station_id, usage_date, count(*) AS sessions_count,
    sum(greatest(ended - greatest(began, list_max(earlier_ends)), 0)) / 1e6 AS busy_seconds,
    busy_seconds / 86400 AS utilization,
    CASE WHEN utilization > 0.8 THEN 'overloaded' WHEN utilization < 0.3 THEN 'underused'
        ELSE 'normal' END AS load_class,
    sum(energy) AS kwh, max(1 + coalesce(len([x FOR x IN earlier_ends IF x > began]), 0)) AS max_concurrent
FROM covered GROUP BY network_id, station_id, usage_date
