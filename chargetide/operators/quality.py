"""Data quality metrics: counts of the rows that cleaning drops, fills with defaults or cannot match."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from chargetide.columns import NETWORK_KEYS
from chargetide.functions.clock import parse_instant
from chargetide.functions.numeric import finite_or_null
from chargetide.operators.readings import (
    PRECEDENCE_COLUMNS,
    ZONE_FIRST_KEYS,
    ZoneFeed,
    finite_measures,
    with_timestamps,
)


def compute_input_quality(raw_sessions: DataFrame, feed: ZoneFeed) -> DataFrame:
    """Count the rows affected by each missing-value rule, per network. A row may count under several rules."""
    reading_quality_df = _compute_reading_quality(
        replace(feed, resolve=_deduplicate_with_counts)
    )
    return (
        _compute_session_quality(raw_sessions)
        .join(reading_quality_df, list(NETWORK_KEYS), "full")
        .fillna(0)
    )


def _compute_session_quality(raw_sessions: DataFrame) -> DataFrame:
    # Pre-aggregating by session id avoids a distinct count and spreads a skewed network across tasks.
    per_session_df = raw_sessions.groupBy(*NETWORK_KEYS, "session_id").agg(
        count("*").alias("copies"),
        count_if(parse_instant(col("connection_time")).isNull()).alias("untimed"),
        count_if(finite_or_null(col("kwh_delivered")).isNull()).alias("defaulted"),
    )
    has_session_id = isnotnull("session_id")
    row_count = col("copies")
    return per_session_df.groupBy(*NETWORK_KEYS).agg(
        F.sum(row_count).alias("raw_sessions"),
        F.sum(when(~has_session_id, row_count)).alias("dropped_sessions"),
        F.sum(when(has_session_id, col("untimed"))).alias("untimed_sessions"),
        F.sum(when(has_session_id, col("defaulted"))).alias("defaulted_kwh"),
        F.sum(when(has_session_id, row_count - 1)).alias("repeated_ids"),
    )


def _deduplicate_with_counts(deliveries: DataFrame) -> DataFrame:
    latest_occupancy = F.max(struct(*PRECEDENCE_COLUMNS))["occupancy"].alias(
        "occupancy"
    )
    return (
        finite_measures(deliveries)
        .groupBy(*ZONE_FIRST_KEYS)
        .agg(latest_occupancy, count("*").alias("copies"))
    )


def _compute_reading_quality(feed: ZoneFeed) -> DataFrame:
    zone_lookup_df = feed.zones.select("zone_id", "capacity", lit(True).alias("listed"))
    readings_df = with_timestamps(
        feed.current(lambda df: df.join(zone_lookup_df, "zone_id", "left")),
        feed.calendar,
        "left",
    )
    return readings_df.groupBy(*NETWORK_KEYS).agg(
        F.sum("copies").alias("raw_readings"),
        F.sum(col("copies") - 1).alias("superseded_readings"),
        count_if(isnull("occupancy")).alias("null_occupancy"),
        count_if(isnull("listed")).alias("unknown_zone"),
        count_if(isnull("ts")).alias("unknown_tick"),
        count_if(col("occupancy") > col("capacity")).alias("over_capacity"),
    )
