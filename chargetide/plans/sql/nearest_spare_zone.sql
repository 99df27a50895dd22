-- uses: zone_hourly_load
WITH placed AS (
    SELECT h.network_id, zone_id, hour_start, utilization, lon, lat
    FROM zone_hourly_load h JOIN charging_zones USING (zone_id)
    WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
), nearest AS (
    SELECT network_id, a.zone_id, hour_start, b.zone_id AS spare_zone_id, b.utilization AS spare_utilization,
        12742 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS distance_km
    FROM placed a JOIN placed b USING (network_id, hour_start) WHERE a.utilization > 0.8 AND b.utilization <= 0.8
    QUALIFY row_number() OVER (
        PARTITION BY network_id, a.zone_id, hour_start ORDER BY round(distance_km, 6), b.zone_id) = 1
)
SELECT network_id, zone_id, hour_start, utilization, spare_zone_id, spare_utilization, distance_km
FROM zone_hourly_load LEFT JOIN nearest USING (network_id, zone_id, hour_start) WHERE utilization > 0.8
