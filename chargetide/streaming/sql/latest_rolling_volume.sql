-- uses: rolling_volume
SELECT *, count(volume) OVER (PARTITION BY network_id, zone_id ORDER BY ts, tick ROWS 35 PRECEDING)::INT AS values_used
FROM rolling_volume
QUALIFY row_number() OVER (PARTITION BY network_id, zone_id ORDER BY ts DESC, tick DESC) = 1
