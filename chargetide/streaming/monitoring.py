"""Streaming jobs that monitor live readings for congestion and for forecast error in planners' outlooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    sequence,
    struct,
    to_date,
    unix_micros,
)

from chargetide.columns import NETWORK_KEYS, SLOT_KEYS, ZONE_KEYS
from chargetide.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    local_time_as_utc,
)
from chargetide.operators import periods, pricing, zones
from chargetide.operators.readings import estimate_sort_partitions, with_zone_features
from chargetide.plans.datasets import Datasets
from chargetide.settings import DEFAULTS, Settings
from chargetide.sources.inputs import InputDir
from chargetide.sources.storage import Folder
from chargetide.sources.versioned import UpsertTable
from chargetide.streaming.readings import HourlyUtilization, ReadingHistory
from chargetide.streaming.runner import AVAILABLE_NOW, Pace, run_stream

# Allowed lateness: readings received more than this long after their tick are too stale to alert on.
ALERT_DEADLINE_HOURS = 6

_ZONE_HOUR_KEY = (*ZONE_KEYS, "hour_start")
_NETWORK_DAY_KEY = (*NETWORK_KEYS, "usage_date")
_ALERTS_SCHEMA = """
    network_id bigint, zone_id bigint, hour_start timestamp_ntz, utilization double, mean_3h double, stands boolean
"""
_OUTLOOKS_SCHEMA = "network_id bigint, hour_of_day int, day_of_week int, outlook_id bigint, issued_at timestamp, u_pred double"
_DAILY_ERRORS_SCHEMA = """
    network_id bigint, usage_date date, hours_used bigint, bias double, mae double, rmse double, regime_misses bigint
"""


def stream_congestion_alerts(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Emit an alert whenever a zone exceeds 80% utilization for three consecutive hours.

    Lateness is based on each row's own arrival time, so results do not depend on batch boundaries. An alert
    is written once, and rewritten only if an on-time correction updates or retracts it.
    """
    datasets = Datasets(spark, input_dir)
    output = Folder(spark, output_dir)
    name = "congestion_alerts"
    history = ReadingHistory(datasets, output, f"{name}/readings")
    zones_df = datasets.table("charging_zones")
    alerts_table = UpsertTable(output, f"{name}/table", _ALERTS_SCHEMA, _ZONE_HOUR_KEY)
    grace_micros = ALERT_DEADLINE_HOURS * SECONDS_PER_HOUR * MICROS_PER_SECOND
    deadlines_df = datasets.calendar.select(
        "tick", (unix_micros(local_time_as_utc("ts")) + grace_micros).alias("deadline")
    )
    is_late = unix_micros("received_at") > col("deadline")

    def process_batch(batch_df: DataFrame, version: int) -> None:
        with_deadline_df = batch_df.join(deadlines_df, "tick")
        output.write_parquet(
            with_deadline_df.filter(is_late).drop("deadline"),
            f"{name}/too_late/version={version}",
        )
        added_df = history.add(
            with_deadline_df.filter(~is_late).drop("deadline"), version
        )
        # A zone has at most one current reading per tick, so all downstream steps can reuse one shuffle by zone.
        zone_partitioning = (
            estimate_sort_partitions(spark, added_df.count()),
            "zone_id",
        )
        affected_hours_df = output.write_parquet(
            _get_affected_hours(added_df.repartition(*zone_partitioning)),
            f"{name}/last_batch",
        )
        alert_keys_df = affected_hours_df.filter("at_stake").select(*_ZONE_HOUR_KEY)

        current_df = history.around(
            added_df, version, affected_hours_df.select(*_ZONE_HOUR_KEY)
        ).repartition(*zone_partitioning)
        hourly_load_df = zones.aggregate_hourly_load(
            with_zone_features(current_df, zones_df)
        )
        alerts_df = zones.congestion_alerts(hourly_load_df).join(
            alert_keys_df, list(_ZONE_HOUR_KEY), "left_semi"
        )
        alerts_table.upsert(
            _diff_alerts(
                alerts_df,
                alerts_table.read(version - 1, alert_keys_df).filter("stands"),
            ),
            version,
        )

    run_stream(
        datasets.inputs.stream("zone_readings", pace.files_per_batch),
        process_batch,
        output,
        name,
        pace,
    )
    return alerts_table.read().filter("stands").drop("stands")


def _get_affected_hours(added_df: DataFrame) -> DataFrame:
    """Return the zone hours to recompute.

    A change can affect the alerts for its own hour and the next two, which are flagged ``at_stake``.
    The preceding hours are included to cover their lookback windows.
    """
    max_shift = zones.ALERT_HOURS - 1
    shift = col("shift")
    changed_hours_df = added_df.select(*_ZONE_HOUR_KEY).distinct()
    exploded_df = changed_hours_df.withColumn(
        "shift", explode(sequence(lit(-max_shift), lit(max_shift)))
    )
    shifted_hour = (col("hour_start") + make_dt_interval(hours=shift)).alias(
        "hour_start"
    )
    return exploded_df.groupBy(*ZONE_KEYS, shifted_hour).agg(
        bool_or(shift >= 0).alias("at_stake")
    )


def _diff_alerts(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return new and updated alerts, plus a tombstone for each alert that no longer applies."""
    metrics = struct("utilization", "mean_3h")
    joined_df = current_df.join(
        previous_df.select(*_ZONE_HOUR_KEY, metrics.alias("announced")),
        list(_ZONE_HOUR_KEY),
        "full",
    )
    return joined_df.filter(~metrics.eqNullSafe(col("announced"))).withColumn(
        "stands", isnotnull("utilization")
    )


def stream_forecast_monitor(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Compare outlooks with live readings and incrementally update each network's daily forecast error.

    Both streams are unioned into one query, so a single checkpoint orders their updates. A day is
    recomputed when one of its hours or an outlook for its weekday changes.
    """
    datasets = Datasets(spark, input_dir)
    output = Folder(spark, output_dir)
    name = "forecast_monitor"
    hourly_utilization = HourlyUtilization(datasets, output, name)
    outlooks_table = UpsertTable(
        output,
        f"{name}/outlooks",
        _OUTLOOKS_SCHEMA,
        (*NETWORK_KEYS, *SLOT_KEYS),
        ("issued_at", "outlook_id"),
    )
    errors_table = UpsertTable(
        output, f"{name}/table", _DAILY_ERRORS_SCHEMA, _NETWORK_DAY_KEY
    )
    readings_stream = datasets.inputs.stream("zone_readings", pace.files_per_batch)
    outlooks_stream = datasets.inputs.stream(
        "utilization_outlooks", pace.files_per_batch
    )
    usage_date = to_date("hour_start").alias("usage_date")
    calendar_hours_df = datasets.calendar.select(usage_date, "hour_start").distinct()
    calendar_days_df = datasets.calendar.select(usage_date, "day_of_week").distinct()

    def process_batch(batch_df: DataFrame, version: int) -> None:
        new_hours_df = hourly_utilization.revise(
            batch_df.filter(isnull("outlook_id")).select(*readings_stream.columns),
            version,
        )
        outlooks_df = batch_df.filter(isnotnull("outlook_id")).select(
            *outlooks_stream.columns
        )
        new_outlooks_df = outlooks_table.upsert(
            pricing.get_latest_outlooks(outlooks_df), version
        )

        outlook_days_df = (
            new_outlooks_df.select(*NETWORK_KEYS, "day_of_week")
            .distinct()
            .join(calendar_days_df, "day_of_week")
        )
        affected_days_df = (
            new_hours_df.select(*NETWORK_KEYS, usage_date)
            .union(outlook_days_df.select(*_NETWORK_DAY_KEY))
            .distinct()
        )
        actuals_df = hourly_utilization.table.read(
            version,
            affected_days_df.join(calendar_hours_df, "usage_date").select(
                *NETWORK_KEYS, "hour_start"
            ),
        )
        errors_df = periods.compute_outlook_errors(
            actuals_df,
            outlooks_table.read(version, affected_days_df.select(*NETWORK_KEYS)),
            settings,
        )
        # A day with no remaining forecast/actual pairs is written with null metrics, as a tombstone for its previous row.
        errors_table.upsert(
            affected_days_df.join(errors_df, list(_NETWORK_DAY_KEY), "left"), version
        )

    run_stream(
        readings_stream.unionByName(outlooks_stream, allowMissingColumns=True),
        process_batch,
        output,
        name,
        pace,
    )
    return errors_table.read().filter(isnotnull("hours_used"))
