-- uses: zone_features
SELECT network_id, hour(ts)::INT AS hour_of_day, (isodow(ts) - 1)::INT AS day_of_week,
    avg(queue_length_proxy) AS queue_length_proxy, avg(occupancy_density) AS occupancy_density,
    avg(capacity) AS capacity, avg(fast_count) AS fast_count,
    arg_min(cbd, zone_id) FILTER (cbd IS NOT NULL) AS cbd,
    arg_min(dynamic_pricing, zone_id) FILTER (dynamic_pricing IS NOT NULL) AS dynamic_pricing
FROM zone_features WHERE ts IS NOT NULL GROUP BY ALL
