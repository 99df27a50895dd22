"""Names of the key columns that identify series, slots and readings."""

from collections.abc import Sequence

Keys = Sequence[str]

NETWORK_KEYS = ("network_id",)
ZONE_KEYS = ("network_id", "zone_id")
STATION_KEYS = ("network_id", "station_id")
READING_KEYS = ("network_id", "zone_id", "tick")

# Measure columns of a reading. Each measure is delivered in separate matrix files.
MEASURE_COLUMNS = ("occupancy", "volume")

# A slot is an hour of the week: hour 0 to 23, and weekday 0 (Monday) to 6.
SLOT_KEYS = ("hour_of_day", "day_of_week")
SLOTS_PER_WEEK = 168

# Placeholder station_id for sessions without a station.
UNKNOWN_STATION = "unknown"
