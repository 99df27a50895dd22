-- Every time text of the raw session export.
SELECT connection_time AS text FROM charging_sessions
UNION ALL
SELECT disconnect_time FROM charging_sessions
