"""Clean charging sessions and aggregate them into hour-of-week demand profiles."""

import zoneinfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    from_utc_timestamp,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    nullif,
    percentile,
    pmod,
    sequence,
    split,
    struct,
    timestamp_seconds,
    try_divide,
    try_make_timestamp,
    unix_date,
    unix_seconds,
    when,
)

from chargetide.columns import NETWORK_KEYS, SLOT_KEYS, UNKNOWN_STATION, Keys
from chargetide.frames import deal_out, evaluated_once, alias_columns
from chargetide.functions.clock import (
    DAYS_PER_TASK,
    is_weekend,
    parse_instant,
    utc_date,
    utc_slot_columns,
)
from chargetide.functions.numeric import finite_or_null, zero_if_null
from chargetide.settings import DEFAULTS, Settings

# An hour of the day is a peak hour if it is at or above this quantile of its series' hourly values.
PEAK_QUANTILE = 0.75

# From 1973 on, every time zone's offsets and clock changes fall on whole minutes.
_WHOLE_MINUTE_ZONES_SINCE = 94_694_400


def clean_sessions(raw_sessions: DataFrame) -> DataFrame:
    """Cast the raw export to typed sessions. Only rows with a null id are dropped; duplicates are kept."""
    return raw_sessions.filter(col("session_id").isNotNull()).select(
        "network_id",
        col("session_id").cast("string"),
        coalesce(col("station_id").cast("string"), lit(UNKNOWN_STATION)).alias(
            "station_id"
        ),
        parse_instant(col("connection_time")).alias("connected_at"),
        parse_instant(col("disconnect_time")).alias("disconnected_at"),
        zero_if_null(finite_or_null(col("kwh_delivered"))).alias("kwh"),
    )


def timed(sessions: DataFrame) -> DataFrame:
    """Filter to sessions with a non-null ``connected_at``."""
    return evaluated_once(sessions, "connected_at").filter(
        col("connected_at").isNotNull()
    )


def session_aggregates() -> list[Column]:
    """Return the aggregate expressions for session count and total energy."""
    return [count("*").alias("sessions_count"), F.sum("kwh").alias("total_kwh")]


def merged_session_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up partial :func:`session_aggregates` results."""
    return [F.sum(name).alias(name) for name in ("sessions_count", "total_kwh")]


def aggregate_by_slot(sessions: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Aggregate session count and energy per series and UTC connection slot. Supports streaming input."""
    return (
        timed(sessions)
        .groupBy(*keys, *alias_columns(utc_slot_columns("connected_at")))
        .agg(*session_aggregates())
    )


def flag_peak_hours(
    hourly_totals: DataFrame, measure: str, keys: Keys = NETWORK_KEYS
) -> DataFrame:
    """Add ``threshold`` and ``is_peak_hour``, given one row per series and hour of day. Ties count as peak."""
    threshold = percentile(measure, PEAK_QUANTILE).over(Window.partitionBy(*keys))
    is_peak = (col(measure) >= col("threshold")).cast("int")
    return hourly_totals.withColumn("threshold", threshold).withColumn(
        "is_peak_hour", is_peak
    )


def compute_peak_hours(slot_totals: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Compute hourly session counts and peak flags from :func:`aggregate_by_slot` output, excluding idle hours."""
    hourly_totals = slot_totals.groupBy(*keys, "hour_of_day").agg(
        F.sum("sessions_count").alias("sessions_count")
    )
    return flag_peak_hours(hourly_totals, "sessions_count", keys)


def session_profile(
    slot_totals: DataFrame, keys: Keys = NETWORK_KEYS, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich :func:`aggregate_by_slot` output with calendar flags, mean energy and flat-tariff revenue."""
    # Collect each hour's seven slots into an array to avoid joining them back after flagging peak hours.
    hourly_totals = slot_totals.groupBy(*keys, "hour_of_day").agg(
        F.sum("sessions_count").alias("hour_sessions"),
        collect_list(struct("day_of_week", "sessions_count", "total_kwh")).alias(
            "days"
        ),
    )
    slots = flag_peak_hours(hourly_totals, "hour_sessions", keys).select(
        *keys, "hour_of_day", "is_peak_hour", inline("days")
    )
    return slots.select(
        *keys,
        *SLOT_KEYS,
        is_weekend(col("day_of_week")).alias("is_weekend"),
        "is_peak_hour",
        "sessions_count",
        "total_kwh",
        try_divide("total_kwh", "sessions_count").alias("avg_kwh_per_session"),
        (settings.baseline_tariff * col("total_kwh")).alias("base_revenue"),
    )


def build_local_session_profile(
    sessions: DataFrame, networks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the session profile in each network's local time, or in UTC if it has no valid IANA time zone.

    Sessions are pre-aggregated by minute before the time zone join, so the join handles
    at most one row per network and minute regardless of session volume.
    """
    epoch_seconds = unix_seconds("connected_at")
    time_bucket = when(
        epoch_seconds >= _WHOLE_MINUTE_ZONES_SINCE, epoch_seconds - epoch_seconds % 60
    ).otherwise(epoch_seconds)
    local_time = from_utc_timestamp(timestamp_seconds("moment"), col("time_zone"))
    keys = (*NETWORK_KEYS, "time_zone")
    slot_totals = (
        timed(sessions)
        .groupBy(*NETWORK_KEYS, time_bucket.alias("moment"))
        .agg(*session_aggregates())
        .join(
            networks.filter(_is_time_zone(col("time_zone"))).select(*keys),
            list(NETWORK_KEYS),
            "left",
        )
        .fillna({"time_zone": "UTC"})
        .groupBy(*keys, *alias_columns(utc_slot_columns(local_time)))
        .agg(*merged_session_aggregates())
    )
    profile = session_profile(slot_totals, keys, settings)
    return profile.select(
        *(column for column in profile.columns if column != "time_zone"), "time_zone"
    )


def _is_time_zone(zone_name: Column) -> Column:
    """Check for an IANA name that the JVM also supports. The JVM check alone would accept ``+05:30``."""
    iana_names = sorted(zoneinfo.available_timezones())
    is_iana_name = array_contains(split(lit(" ".join(iana_names)), " "), zone_name)
    return (
        is_iana_name
        & try_make_timestamp(
            *(lit(part) for part in (2000, 1, 1, 0, 0, 0)), zone_name
        ).isNotNull()
    )


def compute_daily_demand(sessions: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Compute daily sessions, energy, active stations and two weekly trends, zero-filling idle days.

    Each series is processed in chunks of days with a seven-day lookback, so that gap filling
    is spread across many tasks when an invalid date lies centuries away.
    """
    date = col("usage_date")
    station = nullif(col("station_id"), lit(UNKNOWN_STATION))
    active_day = unix_date(date)
    idle_until = col("idle_until")
    day = col("day")
    chunk_start = col("stretch")
    chunk_starts = sequence(
        active_day - pmod(active_day, DAYS_PER_TASK), idle_until + 7, lit(DAYS_PER_TASK)
    )
    days = sequence(
        greatest(active_day, chunk_start - 7),
        least(idle_until, chunk_start + DAYS_PER_TASK - 1),
    )
    series_window = Window.partitionBy(*keys).orderBy(date)
    chunk_window = Window.partitionBy(*keys, chunk_start).orderBy(day)
    measures = ("sessions_count", "total_kwh", "active_stations")
    trends = {
        "kwh_7d_mean": avg("total_kwh").over(chunk_window.rowsBetween(-6, 0)),
        "week_change_pct": 100
        * (
            try_divide("sessions_count", lag("sessions_count", 7).over(chunk_window))
            - 1
        ),
    }
    return (
        timed(sessions)
        .groupBy(*keys, utc_date("connected_at").alias("usage_date"))
        .agg(*session_aggregates(), count_distinct(station).alias("active_stations"))
        .withColumn(
            "idle_until", coalesce(lead(active_day).over(series_window) - 1, active_day)
        )
        .withColumn("stretch", explode(chunk_starts))
        .transform(deal_out, [*keys, "stretch"])
        .withColumn("day", explode(days))
        .withColumns(
            {name: when(day == active_day, col(name)).otherwise(0) for name in measures}
        )
        .withColumns(trends)
        .filter(day >= chunk_start)
        .select(*keys, date_from_unix_date(day).alias("usage_date"), *measures, *trends)
    )
