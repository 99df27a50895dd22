-- uses: charging_sessions = sessions_by_week, zone_readings = readings_by_week, analytical_base
SELECT network_id.week AS delivery_week, * REPLACE (network_id.id AS network_id) FROM analytical_base
