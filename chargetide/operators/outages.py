"""Detection of gaps in a zone's occupancy readings, which must not be mistaken for low demand."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    floor,
    isnotnull,
    lead,
    mode,
    timestamp_diff,
    when,
)

from chargetide.columns import NETWORK_KEYS, ZONE_KEYS


def detect_outages(timed_readings: DataFrame) -> DataFrame:
    """Return one row per gap longer than a zone's reporting interval, and per zone that stopped before its network.

    The interval is the mode of the zone's gaps, with ties resolved to the smallest; it is null for a zone with a
    single timestamp. ``network_silent`` is true if the gap has ended and no other zone in the network reported
    during it.

    Windows run over distinct timestamps, so their partition size is bounded by the number of calendar ticks.
    Only the outage rows are joined to their network's timestamps.
    """
    zone_timestamps = (
        timed_readings.filter(isnotnull("occupancy"))
        .select(*ZONE_KEYS, col("ts").alias("last_seen"))
        .distinct()
    )
    network_window = Window.partitionBy(*NETWORK_KEYS).orderBy("last_seen")
    network_timestamps = (
        zone_timestamps.select(*NETWORK_KEYS, "last_seen")
        .distinct()
        .withColumns(
            {
                "network_next": lead("last_seen").over(network_window),
                "network_last": F.max("last_seen").over(
                    _unbounded_window(network_window)
                ),
            }
        )
    )

    zone_window = Window.partitionBy("zone_id", "network_id").orderBy("last_seen")
    has_resumed = isnotnull("resumed_at")
    gap = _seconds_until("resumed_at")
    interval = col("interval_seconds")
    missed_readings = when(has_resumed, ceil(gap / interval) - 1).otherwise(
        floor(_seconds_until("network_last") / interval)
    )
    return (
        zone_timestamps.withColumn("resumed_at", lead("last_seen").over(zone_window))
        .withColumn(
            "interval_seconds",
            mode(gap, deterministic=True).over(_unbounded_window(zone_window)),
        )
        .filter((gap > interval) | ~has_resumed)
        .join(network_timestamps, [*NETWORK_KEYS, "last_seen"])
        .withColumns(
            {
                "missed_readings": missed_readings,
                "network_silent": has_resumed & expr("network_next = resumed_at"),
            }
        )
        .filter(col("missed_readings") > 0)
        .select(
            *ZONE_KEYS,
            "last_seen",
            "resumed_at",
            "interval_seconds",
            "missed_readings",
            "network_silent"
        )
    )


def _seconds_until(timestamp_col: str) -> Column:
    return timestamp_diff("SECOND", "last_seen", timestamp_col)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
