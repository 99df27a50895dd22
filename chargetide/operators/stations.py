"""Compute per-station revenue and utilization from individual sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from chargetide.columns import NETWORK_KEYS, SLOT_KEYS, STATION_KEYS, UNKNOWN_STATION
from chargetide.frames import deal_out, evaluated_once, alias_columns
from chargetide.functions.clock import (
    DAYS_PER_TASK,
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    utc_date,
    utc_slot_columns,
)
from chargetide.functions.numeric import zero_if_null
from chargetide.functions.tariff import OVERLOADED_THRESHOLD, UNDERUSED_THRESHOLD
from chargetide.operators.sessions import session_aggregates
from chargetide.operators.skew import find_skewed_groups, with_running_total
from chargetide.settings import DEFAULTS, Settings
from chargetide.sources.storage import materialize

_MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def bill_sessions(
    sessions: DataFrame, decisions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each station's revenue at slot prices, falling back to the flat tariff for unpriced slots.

    Sessions are pre-aggregated by station and slot to reduce the join input.
    """
    flat_tariff = settings.baseline_tariff
    energy = col("total_kwh")
    session_count = col("sessions_count")
    revenue = F.sum(coalesce("p_new", lit(flat_tariff)) * energy)
    return (
        sessions.groupBy(
            *STATION_KEYS, *alias_columns(utc_slot_columns("connected_at"))
        )
        .agg(*session_aggregates())
        .join(
            decisions.select(*NETWORK_KEYS, *SLOT_KEYS, "p_new"),
            [*NETWORK_KEYS, *SLOT_KEYS],
            "left",
        )
        .groupBy(*STATION_KEYS)
        .agg(
            F.sum(session_count).alias("sessions_count"),
            zero_if_null(F.sum(when(isnotnull("p_new"), session_count))).alias(
                "priced_sessions"
            ),
            F.sum(energy).alias("total_kwh"),
            (flat_tariff * F.sum(energy)).alias("flat_revenue"),
            revenue.alias("dynamic_revenue"),
            (revenue / F.sum(session_count)).alias("revenue_per_session"),
        )
    )


def station_utilization(sessions: DataFrame) -> DataFrame:
    """Compute busy time, energy and peak concurrency per station and UTC date.

    A sweep line avoids comparing sessions pairwise. Each session increments a running count at its start
    and decrements it at its end; the station is busy while the count is above zero.
    """
    known_station_sessions = sessions.filter(col("station_id") != UNKNOWN_STATION)
    station_day_keys = [*STATION_KEYS, "usage_date"]
    is_skewed = find_skewed_groups(known_station_sessions, STATION_KEYS)
    timeline = with_running_total(
        _compute_concurrency_deltas(known_station_sessions),
        station_day_keys,
        ["moment"],
        col("change"),
        "level",
        is_skewed,
    )

    concurrency = col("level")
    event_time = col("moment")
    busy_end = when(concurrency == 0, event_time)
    busy_start = when(concurrency == col("change"), event_time)
    busy_seconds = (
        F.sum(zero_if_null(busy_end) - zero_if_null(busy_start)) / MICROS_PER_SECOND
    )
    utilization = busy_seconds / SECONDS_PER_DAY
    load_class = (
        when(utilization > OVERLOADED_THRESHOLD, "overloaded")
        .when(utilization < UNDERUSED_THRESHOLD, "underused")
        .otherwise("normal")
    )
    return timeline.groupBy(*station_day_keys).agg(
        F.sum("starts").alias("sessions_count"),
        busy_seconds.alias("busy_seconds"),
        utilization.alias("utilization"),
        load_class.alias("load_class"),
        F.sum("kwh").alias("kwh"),
        F.max(concurrency).alias("max_concurrent"),
    )


def _explode_session_days(sessions: DataFrame) -> DataFrame:
    """Return one row per session and day, which starts at ``midnight``. Multi-year sessions are split across tasks."""
    span = struct(
        unix_micros("connected_at").alias("start"),
        unix_micros("disconnected_at").alias("end"),
    )
    start = col("start")
    end = col("end")
    first_midnight = col("first_midnight")
    chunk_micros = DAYS_PER_TASK * _MICROS_PER_DAY
    spans = evaluated_once(sessions.withColumn("span", span), "span").select(
        *STATION_KEYS, "kwh", "span.*"
    )
    spans = spans.filter(end > start).withColumn(
        "first_midnight", start - pmod(start, _MICROS_PER_DAY)
    )
    spans = materialize(
        spans.withColumn("is_long", end - first_midnight > chunk_micros)
    )
    chunk_start = explode(sequence(first_midnight, end - 1, lit(chunk_micros)))
    long_span_chunks = spans.filter("is_long").withColumn("first_midnight", chunk_start)
    chunks = spans.filter("NOT is_long").unionByName(
        deal_out(long_span_chunks, [*STATION_KEYS, "first_midnight"])
    )
    return chunks.withColumn(
        "midnight",
        explode(
            sequence(
                first_midnight,
                least(end, first_midnight + chunk_micros) - 1,
                lit(_MICROS_PER_DAY),
            )
        ),
    )


def _compute_concurrency_deltas(sessions: DataFrame) -> DataFrame:
    """Split sessions at midnight and compute the net concurrency change per station, day and microsecond of the day."""
    start = col("start")
    end = col("end")
    midnight = col("midnight")
    start_offset = greatest(start - midnight, lit(0))
    end_offset = least(end - midnight, lit(_MICROS_PER_DAY))
    prorated_kwh = col("kwh") * ((end_offset - start_offset) / (end - start))
    events = stack(
        lit(2), start_offset, lit(1), prorated_kwh, end_offset, lit(-1), lit(0.0)
    )
    return (
        _explode_session_days(sessions)
        .withColumn("usage_date", utc_date(timestamp_micros(midnight)))
        .select(*STATION_KEYS, "usage_date", events.alias("moment", "change", "kwh"))
        .groupBy(*STATION_KEYS, "usage_date", "moment")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("starts"),
            F.sum("kwh").alias("kwh"),
        )
    )
