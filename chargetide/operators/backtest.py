"""Point-in-time backtest: compute each day's prices using only the readings that had arrived by then.

History is not replayed day by day. An hour's utilization changes only after the few days on which deliveries
for it arrived, so it is computed once per version, regardless of the length of the history.
Days are epoch days, and a version is valid from ``known_from`` (inclusive) to ``known_until`` (exclusive).
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    hour,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    to_date,
    try_divide,
    unix_date,
    when,
)

from chargetide.columns import NETWORK_KEYS
from chargetide.frames import get_latest_by_key
from chargetide.functions.clock import utc_date
from chargetide.functions.numeric import clip
from chargetide.operators import pricing, readings, utilization
from chargetide.operators.readings import PRECEDENCE_COLUMNS, ZONE_FIRST_KEYS, ZoneFeed
from chargetide.settings import DEFAULTS, Settings

_HOUR_KEYS = (*NETWORK_KEYS, "hour_start")


def build_hourly_versions(feed: ZoneFeed) -> DataFrame:
    """Build every version of each network's hourly ``utilization`` and ``total_volume``, as of subsequent midnights."""
    effective_day = greatest("known_from", _epoch_day() + 1)
    arrivals = feed.deliveries.select(
        *NETWORK_KEYS, "tick", _first_midnight_after_arrival()
    )
    versions = (
        readings.with_timestamps(arrivals, feed.calendar)
        .select(*_HOUR_KEYS, effective_day.alias("version"))
        .distinct()
    )
    version = col("version")
    is_effective = (col("known_from") <= version) & coalesce(
        version < col("known_until"), lit(True)
    )
    resolve = (
        _build_versions_by_zone
        if feed.crowded_zones is None
        else _build_reading_versions
    )
    features = replace(feed, resolve=resolve).all_features()
    if feed.has_small_hours():
        # Partition by hour so that the join, the per-tick zone ranking and the hourly mean share one shuffle.
        features = utilization.plan_hourly_shuffle(
            feed.partitions(), has_small_hours=True
        )(features)
        versions = versions.repartition(feed.partitions(), *_HOUR_KEYS).hint(
            "shuffle_hash"
        )
    features = features.join(versions, list(_HOUR_KEYS)).filter(is_effective)

    hours = utilization.aggregate_by_hour(
        features, (*NETWORK_KEYS, "version"), feed.crowded_series(), ["total_volume"]
    )
    known_until = (
        lead(version)
        .over(Window.partitionBy(*_HOUR_KEYS).orderBy(version))
        .alias("known_until")
    )
    volume_cols = utilization.finalize_load_columns(["total_volume"])
    return hours.select(
        *_HOUR_KEYS,
        version.alias("known_from"),
        known_until,
        "utilization",
        *volume_cols,
    )


def with_point_in_time_forecast(versions: DataFrame) -> DataFrame:
    """Return each hour's final version with ``u_pred``: the mean of that hour on earlier days, as of the start of its day.

    Final versions enter a running sum from their first valid day. Superseded versions are exploded into one
    row per valid day. Nothing is subtracted, so a corrected outlier leaves no floating-point error behind.
    """
    partition_cols = (*NETWORK_KEYS, hour("hour_start"))
    day = col("day")
    is_final = isnull("known_until")
    last_day = least(
        col("known_until") - 1,
        F.max(_epoch_day()).over(Window.partitionBy(*partition_cols)),
    )
    measured_df = versions.filter(isnotnull("utilization"))
    intervals_df = measured_df.withColumn(
        "last_day", when(is_final, col("known_from")).otherwise(last_day)
    )
    history_df = intervals_df.filter("known_from <= last_day").withColumn(
        "day", explode(sequence("known_from", "last_day"))
    )
    actuals_df = measured_df.filter(is_final).select(
        *_HOUR_KEYS, "total_volume", col("utilization").alias("u_actual")
    )

    running_window = Window.partitionBy(*partition_cols).orderBy(day)
    day_window = Window.partitionBy(*partition_cols, day)
    terms = (
        (when(is_final, col("utilization")), running_window),
        (when(~is_final, col("utilization")), day_window),
    )
    count = sum(F.count(values).over(window) for values, window in terms)
    total = sum(
        coalesce(F.sum(values).over(window), lit(0.0)) for values, window in terms
    )
    return (
        history_df.unionByName(
            actuals_df.withColumn("day", _epoch_day()), allowMissingColumns=True
        )
        .withColumns(
            {
                "history_hours": count,
                "u_pred": clip(F.round(try_divide(total, count), 9), 0.0, 1.0),
            }
        )
        .filter(isnotnull("u_actual"))
        .select(*actuals_df.columns, "history_hours", "u_pred")
    )


def price_hours(hours: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Price :func:`with_point_in_time_forecast` rows that have parameters. Hours without history use the baseline tariff."""
    demand_df = hours.withColumn(
        "demand_volume", pricing.demand_volume(hours, settings)
    )
    return pricing.with_revenue(
        pricing.with_price(demand_df, "u_pred", settings), settings
    ).select(
        *_HOUR_KEYS,
        "history_hours",
        "u_pred",
        "u_actual",
        "regime",
        coalesce("p_new", lit(float(settings.baseline_tariff))).alias("p_new"),
        "revenue_baseline",
        coalesce("revenue_new", "revenue_baseline").alias("revenue_new"),
    )


def _build_reading_versions(deliveries: DataFrame) -> DataFrame:
    """Keep the latest delivery per reading and arrival day, with its validity interval."""
    dated_df = readings.finite_measures(deliveries).select(
        "*", _first_midnight_after_arrival()
    )
    known_until = lead("known_from").over(
        Window.partitionBy(*ZONE_FIRST_KEYS).orderBy("known_from")
    )
    return get_latest_by_key(
        dated_df, (*ZONE_FIRST_KEYS, "known_from"), PRECEDENCE_COLUMNS
    ).withColumn("known_until", known_until)


def _build_versions_by_zone(deliveries: DataFrame) -> DataFrame:
    """Compute :func:`_build_reading_versions` with a single sort, for zones whose deliveries fit in one task."""
    dated_df = readings.finite_measures(deliveries).select(
        "*", _first_midnight_after_arrival()
    )
    window = readings.zone_history_window().orderBy("tick", *PRECEDENCE_COLUMNS)
    known_until = when(
        lead("tick").over(window) == col("tick"), lead("known_from").over(window)
    )
    return dated_df.withColumn("known_until", known_until).filter(
        "known_until IS DISTINCT FROM known_from"
    )


def _first_midnight_after_arrival() -> Column:
    return (unix_date(utc_date("received_at")) + 1).alias("known_from")


def _epoch_day() -> Column:
    return unix_date(to_date("hour_start"))
