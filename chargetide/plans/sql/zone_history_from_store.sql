-- uses: zone_features, rolling_volume
SELECT network_id, zone_id, tick, ts, utilization, queue_length_proxy, occupancy_density, rolling_3h_volume
FROM zone_features JOIN rolling_volume USING (network_id, zone_id, tick, ts)
