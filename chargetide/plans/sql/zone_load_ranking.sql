-- uses: zone_hourly_load
WITH hours AS (
    SELECT *, hour(hour_start)::INT AS h, round(avg(utilization) OVER (PARTITION BY network_id, zone_id, h), 9) AS usual
    FROM zone_hourly_load WHERE utilization IS NOT NULL
)
SELECT network_id, zone_id, count(*) AS hours_used, count(*) FILTER (utilization > 0.8) AS overloaded_hours,
    count(*) FILTER (utilization < 0.3) AS underused_hours, avg(utilization) AS mean_utilization,
    first(h ORDER BY usual DESC, h) AS busiest_hour, first(h ORDER BY usual, h) AS quietest_hour,
    row_number() OVER (PARTITION BY network_id ORDER BY round(avg(utilization), 9) DESC, zone_id) AS load_rank
FROM hours GROUP BY network_id, zone_id
