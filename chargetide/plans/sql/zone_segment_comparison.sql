-- uses: zone_hourly_load
SELECT CASE cbd WHEN 1 THEN 'central' WHEN 0 THEN 'other' ELSE 'unknown' END AS district,
    CASE dynamic_pricing WHEN 1 THEN 'dynamic' WHEN 0 THEN 'flat' ELSE 'unknown' END AS pricing,
    CASE sign(fast_count) WHEN 1 THEN 'fast' WHEN 0 THEN 'slow' ELSE 'unknown' END AS chargers,
    hour(hour_start)::INT AS hour_of_day, count(DISTINCT zone_id) AS zone_count, count(*) AS zone_hours,
    avg(utilization) AS utilization_mean, round(stddev_samp(utilization), 9) AS utilization_std,
    100 * avg((utilization > 0.8)::INT) AS overloaded_pct
FROM zone_hourly_load LEFT JOIN charging_zones USING (zone_id) WHERE utilization IS NOT NULL GROUP BY ALL
