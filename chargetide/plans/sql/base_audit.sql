-- Expects the two bases as stored_base and rebuilt_base.
WITH versions AS (
    SELECT network_id, hour_of_day, day_of_week, is_stored, sessions_count,
        CASE WHEN isfinite(mean_utilization) THEN mean_utilization END AS u,
        [is_weekend, is_peak_hour, sessions_count, total_kwh, avg_kwh_per_session, base_revenue, u, total_volume,
            rolling_3h_volume, queue_length_proxy, occupancy_density, capacity, fast_count, cbd,
            dynamic_pricing]::DOUBLE[] AS measures
    FROM (SELECT *, true AS is_stored FROM stored_base UNION ALL BY NAME SELECT *, false AS is_stored FROM rebuilt_base)
), totals AS (
    SELECT network_id, count(o.measures) AS slots_before,
        count(*) FILTER (o.measures IS NULL) AS slots_added,
        count(*) FILTER (n.measures IS NULL OR (o.u IS NOT NULL AND n.u IS NULL)) AS slots_lost,
        count(*) FILTER (o.measures IS NOT NULL AND n.measures IS NOT NULL AND list_bool_or([
            (pair[1] IS NULL) <> (pair[2] IS NULL) OR abs(pair[2] - pair[1]) > 1e-9 * greatest(abs(pair[1]), 1)
            FOR pair IN list_zip(o.measures, n.measures)
        ])) AS slots_changed,
        coalesce(sum(o.sessions_count), 0)::BIGINT AS sessions_before,
        coalesce(sum(n.sessions_count), 0)::BIGINT AS sessions_after,
        round(avg(abs(n.u - o.u)), 9) AS utilization_shift
    FROM (FROM versions WHERE is_stored) o
    FULL JOIN (FROM versions WHERE NOT is_stored) n USING (network_id, hour_of_day, day_of_week)
    GROUP BY 1
), reasons AS (
    SELECT *, nullif(concat_ws(', ',
        CASE WHEN 10 * slots_lost > slots_before THEN 'lost_slots' END,
        CASE WHEN 10 * sessions_after < 9 * sessions_before THEN 'lost_sessions' END,
        CASE WHEN utilization_shift > 0.1::DOUBLE THEN 'utilization_shift' END), '') AS reason
    FROM totals
)
SELECT * EXCLUDE (reason),
    CASE WHEN reason IS NOT NULL THEN 'held' WHEN slots_before = 0 THEN 'new'
        WHEN slots_added + slots_lost + slots_changed > 0 THEN 'revised' ELSE 'unchanged' END AS verdict,
    reason
FROM reasons
