-- uses: current_readings, tick_calendar
WITH times AS MATERIALIZED (
    SELECT DISTINCT network_id, zone_id, ts FROM current_readings JOIN tick_calendar USING (tick)
    WHERE occupancy IS NOT NULL
), gaps AS MATERIALIZED (
    SELECT network_id, zone_id, ts AS last_seen,
        lead(ts) OVER (PARTITION BY network_id, zone_id ORDER BY ts) AS resumed_at,
        date_diff('second', ts, max(ts) OVER (PARTITION BY network_id)) AS remaining
    FROM times
), intervals AS (
    SELECT network_id, zone_id, date_diff('second', last_seen, resumed_at) AS interval_seconds
    FROM gaps WHERE resumed_at IS NOT NULL GROUP BY network_id, zone_id, interval_seconds
    QUALIFY row_number() OVER (PARTITION BY network_id, zone_id ORDER BY count(*) DESC, interval_seconds) = 1
), outages AS (
    SELECT network_id, zone_id, last_seen, resumed_at, interval_seconds,
        coalesce(date_diff('second', last_seen, resumed_at) - 1, remaining) // interval_seconds AS missed_readings
    FROM gaps JOIN intervals USING (network_id, zone_id) WHERE missed_readings > 0
)
SELECT *, resumed_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM (SELECT DISTINCT network_id, ts FROM times) t
    WHERE t.network_id = o.network_id AND t.ts > o.last_seen AND t.ts < o.resumed_at) AS network_silent
FROM outages o
