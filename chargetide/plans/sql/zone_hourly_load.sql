-- uses: zone_features
SELECT network_id, zone_id, date_trunc('hour', ts) AS hour_start, count(*) AS readings,
    round(avg(f.utilization), 12) AS utilization, max(f.utilization) AS peak_utilization,
    coalesce(sum(volume), 0) AS total_volume, avg(queue_length_proxy) AS queue_length_proxy
FROM zone_features f WHERE ts IS NOT NULL GROUP BY 1, 2, 3
