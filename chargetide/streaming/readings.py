"""Streaming jobs that maintain the current zone readings and the live features derived from them.

A watermark would drop late readings and corrections, so readings are persisted in a table instead
of streaming state, and each micro-batch recomputes only the affected rows.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
    to_date,
)

from chargetide.columns import MEASURE_COLUMNS, NETWORK_KEYS, READING_KEYS, ZONE_KEYS
from chargetide.frames import get_latest_by_key
from chargetide.operators import readings, utilization
from chargetide.operators.skew import (
    route_by_group_size,
    count_rows_and_find_skew,
    find_skewed_groups,
)
from chargetide.plans.datasets import Datasets
from chargetide.sources import schemas
from chargetide.sources.inputs import InputDir, Inputs
from chargetide.sources.storage import Folder, materialize
from chargetide.sources.versioned import UpsertTable
from chargetide.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_TIMED_READINGS_SCHEMA = """
    tick bigint, hour_start timestamp_ntz, network_id bigint, zone_id bigint,
    occupancy double, volume double, received_at timestamp
"""
_HOURLY_UTILIZATION_SCHEMA = (
    "network_id bigint, hour_start timestamp_ntz, ticks_used bigint, utilization double"
)
_LATEST_VOLUME_SCHEMA = """
    network_id bigint, zone_id bigint, tick bigint, ts timestamp_ntz,
    volume double, rolling_3h_volume double, values_used int,
    tail array<struct<tick bigint, occupancy double, volume double, received_at timestamp>>
"""

# The tick comes first so that compacted files are sorted by time, which enables Parquet data skipping.
_TIMED_READING_KEY = ("tick", "hour_start", *ZONE_KEYS)
_MAX_SCANNED_RANGES = 64


def _get_latest_timed_readings(
    batch_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Deduplicate a batch's readings and keep those with known ticks, using one shuffle sized to avoid sort spills."""
    row_count, is_skewed = count_rows_and_find_skew(batch_df, ["zone_id"])
    num_partitions = readings.estimate_sort_partitions(batch_df.sparkSession, row_count)
    return route_by_group_size(
        batch_df,
        is_skewed,
        lambda regular_df: readings.get_current_readings_with_time(
            regular_df.repartition(num_partitions, "zone_id"), calendar_df
        ),
        lambda skewed_df: readings.with_timestamps(
            readings.current_readings(skewed_df), calendar_df
        ),
    )


class ReadingHistory:
    """A table of the current readings for known ticks, laid out for efficient time-range reads."""

    def __init__(self, datasets: Datasets, output: Folder, name: str) -> None:
        self._calendar = datasets.calendar
        self._table = UpsertTable(
            output,
            name,
            _TIMED_READINGS_SCHEMA,
            _TIMED_READING_KEY,
            readings.PRECEDENCE_COLUMNS,
        )

    def add(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Upsert a batch and return its deduplicated readings with their ``hour_start``."""
        return self._table.upsert(
            _get_latest_timed_readings(batch_df, self._calendar), version
        )

    def around(
        self, added_df: DataFrame, version: int, keys_df: DataFrame
    ) -> DataFrame:
        """Return the current readings whose series key and ``hour_start`` appear in ``keys_df``.

        ``keys_df`` must cover all of ``added_df``, the readings added in this version, so only earlier
        versions need to be read.
        """
        if version == 1:
            return added_df
        previous_df = self._table.read(version - 1, keys_df).filter(
            self._near(keys_df.select("hour_start"))
        )
        return get_latest_by_key(
            previous_df.unionByName(added_df),
            _TIMED_READING_KEY,
            readings.PRECEDENCE_COLUMNS,
        )

    def _near(self, hours_df: DataFrame) -> Column:
        """Build a filter of literal per-day tick ranges covering the given hours, for Parquet predicate pushdown."""
        ticks_df = self._calendar.join(hours_df.distinct(), "hour_start", "left_semi")
        ranges = sorted(
            row[1:]
            for row in ticks_df.groupBy(to_date("ts"))
            .agg(F.min("tick"), F.max("tick"))
            .collect()
        )
        older_ranges, ranges = (
            ranges[:-_MAX_SCANNED_RANGES],
            ranges[-_MAX_SCANNED_RANGES:],
        )
        ranges += (
            [(older_ranges[0][0], max(upper for _, upper in older_ranges))]
            if older_ranges
            else []
        )
        return reduce(
            operator.or_,
            (col("tick").between(*bounds) for bounds in ranges),
            lit(False),
        )


class HourlyUtilization:
    """An incrementally updated table of hourly utilization per network."""

    def __init__(self, datasets: Datasets, output: Folder, name: str) -> None:
        self._zones = datasets.table("charging_zones")
        self._calendar = datasets.calendar
        self._history = ReadingHistory(datasets, output, f"{name}/readings")
        self.table = UpsertTable(
            output,
            f"{name}/hours",
            _HOURLY_UTILIZATION_SCHEMA,
            (*NETWORK_KEYS, "hour_start"),
        )

    def revise(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Upsert a batch of readings and return the recomputed hourly rows."""
        added_df = self._history.add(batch_df, version)
        hour_keys = (*NETWORK_KEYS, "hour_start")
        current_df = self._history.around(
            added_df, version, added_df.select(*hour_keys).distinct()
        )
        row_count, is_skewed_hour = count_rows_and_find_skew(current_df, hour_keys)
        if readings.should_pack(added_df.sparkSession, row_count):
            materialized_df = (
                added_df
                if current_df is added_df
                else materialize(current_df.select(*READING_KEYS, *MEASURE_COLUMNS))
            )
            # As in a zone-bucketed store, these readings are already deduplicated, so arrival times need not be shuffled.
            feed = readings.ZoneFeed(
                materialized_df.drop("hour_start"),
                self._zones,
                self._calendar,
                stored_by_zone=True,
            )
            return self.table.upsert(utilization.hourly_utilization(feed), version)
        features_df = readings.with_zone_features(current_df, self._zones)
        is_skewed = (
            None
            if is_skewed_hour is None
            else _get_hours_with_skewed_ticks(current_df, is_skewed_hour)
        )
        shuffle_plan = utilization.plan_hourly_shuffle(
            readings.estimate_sort_partitions(added_df.sparkSession, row_count),
            is_skewed_hour is None,
        )
        return self.table.upsert(
            utilization.aggregate_by_hour(
                features_df, crowded=is_skewed, deal=shuffle_plan
            ),
            version,
        )


def _get_hours_with_skewed_ticks(
    current_df: DataFrame, is_skewed_hour: Column
) -> Column | None:
    """Return the skewed-hour predicate if any single tick is too large for one task, otherwise None."""
    return (
        None
        if find_skewed_groups(current_df, (*NETWORK_KEYS, "tick")) is None
        else is_skewed_hour
    )


def current_readings(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert incoming readings into a table with one row per zone and tick, regardless of arrival order."""
    output = Folder(spark, output_dir)
    name = "current_readings"
    table = UpsertTable(
        output,
        f"{name}/table",
        schemas.INPUTS["zone_readings"],
        READING_KEYS,
        readings.PRECEDENCE_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        table.upsert(readings.current_readings(batch_df), version)

    run_stream(
        Inputs(spark, input_dir).stream("zone_readings", pace.files_per_batch),
        process_batch,
        output,
        name,
        pace,
    )
    return table.read()


def stream_hourly_utilization(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each network's hourly blended utilization as new readings, late data and corrections arrive."""
    datasets = Datasets(spark, input_dir)
    output = Folder(spark, output_dir)
    name = "hourly_utilization"
    hourly_utilization = HourlyUtilization(datasets, output, name)
    run_stream(
        datasets.inputs.stream("zone_readings", pace.files_per_batch),
        hourly_utilization.revise,
        output,
        name,
        pace,
    )
    return hourly_utilization.table.read()


def stream_rolling_volume(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each zone's latest rolling volume as a live forecasting feature.

    A reading that leaves a zone's 36-reading window can never re-enter it, so that window is the only
    state needed per zone. Each batch reads and writes state only for the zones it contains.
    """
    datasets = Datasets(spark, input_dir)
    output = Folder(spark, output_dir)
    name = "rolling_volume"
    volume_table = UpsertTable(
        output, f"{name}/table", _LATEST_VOLUME_SCHEMA, ZONE_KEYS
    )
    recency_rank = row_number().over(
        readings.zone_history_window().orderBy(desc("ts"), desc("tick"))
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        state_df = volume_table.read(
            version - 1, batch_df.select(*ZONE_KEYS).distinct()
        ).select(*ZONE_KEYS, inline("tail"))
        current_df = _get_latest_timed_readings(
            state_df.unionByName(batch_df), datasets.calendar
        )
        recent_df = current_df.withColumn("age", recency_rank).filter(
            col("age") <= readings.ROLLING_WINDOW_READINGS
        )
        zone_volumes_df = recent_df.groupBy(*ZONE_KEYS).agg(
            F.max(struct("ts", "tick", "volume")).alias("newest"),
            avg("volume").alias("rolling_3h_volume"),
            count("volume").cast("int").alias("values_used"),
            collect_list(struct(*state_df.drop(*ZONE_KEYS).columns)).alias("tail"),
        )
        volume_table.upsert(zone_volumes_df.select("*", "newest.*"), version)

    run_stream(
        datasets.inputs.stream("zone_readings", pace.files_per_batch),
        process_batch,
        output,
        name,
        pace,
    )
    return volume_table.read().drop("tail")
