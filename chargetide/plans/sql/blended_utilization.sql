-- uses: zone_features
SELECT network_id, tick, count(f.utilization) AS zones_used, avg(f.utilization) AS zone_mean,
    quantile_cont(f.utilization, 0.9) AS zone_p90, 0.4 * zone_mean + 0.6 * zone_p90 AS utilization
FROM zone_features f GROUP BY network_id, tick
