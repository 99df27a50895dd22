-- The Monday of every UTC week in which anything arrived.
SELECT DISTINCT date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS monday
FROM (SELECT received_at FROM charging_sessions UNION ALL SELECT received_at FROM zone_readings)
