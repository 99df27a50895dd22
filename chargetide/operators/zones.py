"""Zone-level operators: hourly load, and the rankings, congestion episodes and tariffs derived from it.

Window partitions hold one zone's timestamped readings or hours, so the calendar bounds their size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hour,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    stddev_samp,
    struct,
    when,
)

from chargetide.columns import NETWORK_KEYS, SLOT_KEYS, ZONE_KEYS, Keys
from chargetide.frames import alias_columns, cumulative_window
from chargetide.functions import packs
from chargetide.functions.clock import hours_since_epoch
from chargetide.functions.numeric import clip, zero_if_null
from chargetide.functions.tariff import OVERLOADED_THRESHOLD, UNDERUSED_THRESHOLD
from chargetide.operators import pricing, tuning
from chargetide.operators.evaluation import run_aggregates
from chargetide.operators.readings import ZoneFeed, zone_history_window
from chargetide.operators.skew import with_running_total
from chargetide.operators.utilization import by_slot
from chargetide.settings import DEFAULTS, Settings

# Minimum number of readings in a congestion episode, and maximum gap between consecutive readings.
EPISODE_READINGS = 3
EPISODE_GAP_MINUTES = 60

# Number of consecutive overloaded calendar hours that triggers an alert.
ALERT_HOURS = 3


def aggregate_hourly_load(features: DataFrame) -> DataFrame:
    """Aggregate timestamped readings per zone and calendar hour.

    Mean utilization is rounded to twelve decimals to keep threshold comparisons stable.
    """
    return features.groupBy(*ZONE_KEYS, "hour_start").agg(
        count("*").alias("readings"),
        F.round(avg("utilization"), 12).alias("utilization"),
        F.max("utilization").alias("peak_utilization"),
        zero_if_null(F.sum("volume")).alias("total_volume"),
        avg("queue_length_proxy").alias("queue_length_proxy"),
    )


def aggregate_hourly_load_from_feed(feed: ZoneFeed) -> DataFrame:
    """Compute :func:`aggregate_hourly_load` for a feed, using packed readings if it is large and needs a shuffle."""
    hours = aggregate_hourly_load(feed.timed_features())
    if feed.stored_by_zone or not feed.suits_packs():
        return hours
    return feed.fold_packs(packs.zone_hours, hours.schema, ZONE_KEYS).withColumn(
        "utilization", F.round("utilization", 12)
    )


def filter_measured_hours(hours: DataFrame) -> DataFrame:
    """Keep hours with non-null utilization and add the ``hour_no`` column that :func:`lag_by_hours` orders by."""
    return hours.filter(isnotnull("utilization")).withColumn(
        "hour_no", hours_since_epoch("hour_start")
    )


def lag_by_hours(
    hours: int, keys: Keys = ZONE_KEYS, column: str = "utilization"
) -> Column:
    """Return the series' value exactly ``hours`` calendar hours earlier, or null if that hour is missing."""
    return F.max(column).over(
        Window.partitionBy(*keys).orderBy("hour_no").rangeBetween(-hours, -hours)
    )


def tariff_card(hours: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the recommended price and resulting revenue per zone and slot, using the default parameters."""
    slots = by_slot(
        filter_measured_hours(hours),
        ZONE_KEYS,
        [F.sum("total_volume").alias("total_volume")],
    )
    slots = pricing.with_default_parameters(
        slots.select(*ZONE_KEYS, *SLOT_KEYS, "mean_utilization", "total_volume"),
        settings,
    )
    return pricing.build_tariff_card(slots, settings)


def adaptive_tariffs(
    hours: DataFrame,
    settings: Settings = DEFAULTS,
    calendar: DataFrame | None = None,
    in_lockstep: bool = False,
) -> DataFrame:
    """Tune each zone's tariff, using utilization 24 hours earlier as the forecast, and summarize each run.

    Passing the source ``calendar`` avoids an extra scan of ``hours`` to find the maximum run length.
    """
    max_steps = (
        (hours if calendar is None else calendar)
        .select("hour_start")
        .distinct()
        .count()
    )
    outcomes = (
        filter_measured_hours(hours)
        .withColumn("u_pred", clip(lag_by_hours(24), 0.0, 1.0))
        .transform(
            pricing.as_steps,
            ZONE_KEYS,
            settings,
            order_by=["hour_no"],
            utilization="utilization",
        )
        .select(
            *ZONE_KEYS,
            "step",
            "u_pred",
            "u_actual",
            "q_actual",
            "baseline_queue",
            "demand_volume",
        )
        .transform(pricing.with_default_parameters, settings)
        .transform(tuning.tune, ZONE_KEYS, settings, max_steps, in_lockstep)
    )
    steps_run, *summary_aggs = alias_columns(run_aggregates(outcomes))
    revenue_aggs = (
        F.sum(name).alias(name) for name in ("revenue_baseline", "revenue_new")
    )
    return outcomes.groupBy(*ZONE_KEYS).agg(steps_run, *revenue_aggs, *summary_aggs)


def rank_zones_by_load(hours: DataFrame, crowded: Column | None = None) -> DataFrame:
    """Rank each network's zones by descending mean utilization, with their busiest and quietest hour of day.

    ``crowded`` flags skewed networks that have too many zones to rank in one task.
    """
    utilization = col("utilization")
    hours_of_day = (
        filter_measured_hours(hours)
        .groupBy(*ZONE_KEYS, hour("hour_start").alias("hour_of_day"))
        .agg(
            count("*").alias("hours_used"),
            count_if(utilization > OVERLOADED_THRESHOLD).alias("overloaded_hours"),
            count_if(utilization < UNDERUSED_THRESHOLD).alias("underused_hours"),
            F.sum(utilization).alias("total"),
            F.round(avg(utilization), 9).alias("usual"),
        )
    )
    zones = hours_of_day.groupBy(*ZONE_KEYS).agg(
        *(
            F.sum(name).alias(name)
            for name in ("hours_used", "overloaded_hours", "underused_hours")
        ),
        (F.sum("total") / F.sum("hours_used")).alias("mean_utilization"),
        min_by("hour_of_day", struct(-col("usual"), "hour_of_day")).alias(
            "busiest_hour"
        ),
        min_by("hour_of_day", struct("usual", "hour_of_day")).alias("quietest_hour"),
    )
    rank_order = [F.round("mean_utilization", 9).desc(), "zone_id"]
    return with_running_total(
        zones, NETWORK_KEYS, rank_order, lit(1), "load_rank", crowded
    )


def compare_segments(hours: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare intraday utilization by district, pricing and charger type, across all networks."""

    def label_segment(
        column: str, condition: Column, match_label: str, zero_label: str
    ) -> Column:
        return (
            when(condition, match_label)
            .when(col(column) == 0, zero_label)
            .otherwise("unknown")
        )

    segments = {
        "district": label_segment("cbd", col("cbd") == 1, "central", "other"),
        "pricing": label_segment(
            "dynamic_pricing", col("dynamic_pricing") == 1, "dynamic", "flat"
        ),
        "chargers": label_segment("fast_count", col("fast_count") > 0, "fast", "slow"),
        "hour_of_day": hour("hour_start"),
    }
    return (
        filter_measured_hours(hours)
        .join(
            zones.select("zone_id", "cbd", "dynamic_pricing", "fast_count"),
            "zone_id",
            "left",
        )
        .groupBy(*alias_columns(segments))
        .agg(
            count_distinct("zone_id").alias("zone_count"),
            count("*").alias("zone_hours"),
            avg("utilization").alias("utilization_mean"),
            F.round(stddev_samp("utilization"), 9).alias("utilization_std"),
            (
                100 * count_if(col("utilization") > OVERLOADED_THRESHOLD) / count("*")
            ).alias("overloaded_pct"),
        )
    )


def find_congestion_episodes(features: DataFrame) -> DataFrame:
    """Sessionize each zone's consecutive overloaded readings into episodes, with their length, peak and mean queue."""
    is_overloaded = col("utilization") > OVERLOADED_THRESHOLD
    prev_overloaded_ts = lag(when(is_overloaded, col("ts"))).over(zone_history_window())
    continues_episode = col("ts") <= prev_overloaded_ts + expr(
        f"interval {EPISODE_GAP_MINUTES} minutes"
    )
    return (
        features.withColumn("opens", when(continues_episode, 0).otherwise(1))
        .filter(is_overloaded)
        .withColumn(
            "episode", F.sum("opens").over(cumulative_window(ZONE_KEYS, "ts", "tick"))
        )
        .groupBy(*ZONE_KEYS, "episode")
        .agg(
            max_by("tick", "opens").alias("first_tick"),
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("readings"),
            F.max("utilization").alias("peak_utilization"),
            avg("queue_length_proxy").alias("mean_queue"),
        )
        .filter(col("readings") >= EPISODE_READINGS)
        .drop("episode")
    )


def congestion_alerts(hours: DataFrame) -> DataFrame:
    """Return each zone hour that completes three consecutive overloaded calendar hours, with their mean utilization."""
    alert_window = (
        Window.partitionBy(*ZONE_KEYS)
        .orderBy("hour_no")
        .rangeBetween(1 - ALERT_HOURS, 0)
    )
    return (
        filter_measured_hours(hours)
        .filter(col("utilization") > OVERLOADED_THRESHOLD)
        .withColumns(
            {
                "run": count("*").over(alert_window),
                "mean_3h": avg("utilization").over(alert_window),
            }
        )
        .filter(col("run") == ALERT_HOURS)
        .select(*ZONE_KEYS, "hour_start", "utilization", "mean_3h")
    )
