-- uses: convert_sessions, current_readings, tick_calendar
WITH facts AS (
    SELECT network_id, 'raw' AS kind, session_id IS NULL AS dropped,
        session_id IS NOT NULL AND NOT coalesce(isfinite(kwh_delivered), false) AS defaulted
    FROM charging_sessions
    UNION ALL BY NAME SELECT network_id, 'session' AS kind, session_id, connected_at FROM convert_sessions
    UNION ALL BY NAME SELECT network_id, 'delivery' AS kind FROM zone_readings
    UNION ALL BY NAME
    SELECT r.network_id, 'reading' AS kind, occupancy, capacity, z.zone_id AS listed, ts
    FROM current_readings r LEFT JOIN charging_zones z ON r.zone_id = z.zone_id LEFT JOIN tick_calendar USING (tick)
)
SELECT network_id, count(*) FILTER (kind = 'raw') AS raw_sessions, count(*) FILTER (dropped) AS dropped_sessions,
    count(*) FILTER (kind = 'session' AND connected_at IS NULL) AS untimed_sessions,
    count(*) FILTER (defaulted) AS defaulted_kwh, count(session_id) - count(DISTINCT session_id) AS repeated_ids,
    count(*) FILTER (kind = 'delivery') AS raw_readings,
    raw_readings - count(*) FILTER (kind = 'reading') AS superseded_readings,
    count(*) FILTER (kind = 'reading' AND occupancy IS NULL) AS null_occupancy,
    count(*) FILTER (kind = 'reading' AND listed IS NULL) AS unknown_zone,
    count(*) FILTER (kind = 'reading' AND ts IS NULL) AS unknown_tick,
    count(*) FILTER (occupancy > capacity) AS over_capacity
FROM facts GROUP BY network_id
