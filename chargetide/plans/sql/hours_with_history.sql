-- uses: zone_readings = readings_by_midnight, hourly_utilization, zone_hourly_load
WITH final AS (
    SELECT network_id.id AS id, hour_start, h.utilization AS u_actual, sum(total_volume) AS volume
    FROM hourly_utilization h JOIN zone_hourly_load USING (network_id, hour_start)
    WHERE year(network_id.cutoff) = 99999 AND h.utilization IS NOT NULL GROUP BY ALL
)
SELECT id AS network_id, f.hour_start, u_actual, if(volume > 0, volume, 1) AS v, count(utilization) AS history_hours,
    if(history_hours > 0, least(greatest(round(avg(utilization), 9), 0), 1), NULL) AS u
FROM final f LEFT JOIN hourly_utilization h ON h.network_id = {'cutoff': f.hour_start::DATE, 'id': id}
    AND hour(h.hour_start) = hour(f.hour_start) AND h.hour_start < f.hour_start
GROUP BY id, f.hour_start, u_actual, volume
