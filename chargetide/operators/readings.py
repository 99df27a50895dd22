"""Deduplicate and enrich raw reading deliveries to produce one reading per zone and tick.

Readings are by far the largest input, so :class:`ZoneFeed` shuffles them as little as it safely can.
"""

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    greatest,
    isnull,
    lead,
    lit,
    pmod,
    shiftleft,
    struct,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargetide.columns import MEASURE_COLUMNS, NETWORK_KEYS, ZONE_KEYS, Keys
from chargetide.frames import get_latest_by_key
from chargetide.functions import packs
from chargetide.functions.clock import hours_since_epoch
from chargetide.functions.numeric import finite_or_null, zero_if_null
from chargetide.operators import skew
from chargetide.sources.storage import checkpoint

ZONE_ATTRIBUTES = ("capacity", "fast_count", "area", "cbd", "dynamic_pricing")

# Deduplication keeps the delivery that sorts last by these columns.
PRECEDENCE_COLUMNS = ("received_at", *MEASURE_COLUMNS)

# The reading key in grouping order: Spark sorts fastest when the leading column has high cardinality.
ZONE_FIRST_KEYS = ("zone_id", "network_id", "tick")

# Three hours of five-minute readings.
ROLLING_WINDOW_READINGS = 36

# Below this many readings, starting Python workers costs more than packing saves.
MIN_PACKED_ROWS_CONF = "spark.chargetide.minPackedRows"
_DEFAULT_PACKED_ROWS = 1_000_000
# An array element uses far less memory than a row, so a task can hold this many values per row of its row limit.
_VALUES_PER_ROW = 8

_DELIVERIES_PER_PARTITION = 2_000_000
_DELIVERIES_PER_BUCKET = 500_000
_MAX_PARTITIONS = 200_000


def finite_measures(deliveries: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null."""
    return deliveries.withColumns(
        {name: finite_or_null(col(name)) for name in MEASURE_COLUMNS}
    )


def current_readings(deliveries: DataFrame) -> DataFrame:
    """Keep the entire latest delivery for each network, zone and tick, even if its measures are null."""
    return get_latest_by_key(
        finite_measures(deliveries), ZONE_FIRST_KEYS, PRECEDENCE_COLUMNS
    )


def readings_from_cells(cells: DataFrame) -> DataFrame:
    """Pivot cells to one reading per network, zone and tick, taking each measure from the latest matrix of that kind."""
    versioned_cell = struct("received_at", "file_id", "reading")
    latest_measures = (
        F.max(when(col("matrix_kind") == kind, versioned_cell))["reading"].alias(kind)
        for kind in MEASURE_COLUMNS
    )
    return (
        cells.where(col("matrix_kind").isin(*MEASURE_COLUMNS))
        .groupBy(*ZONE_FIRST_KEYS)
        .agg(*latest_measures)
    )


def with_timestamps(
    readings: DataFrame, calendar: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``ts`` and ``hour_start``. Unknown ticks are dropped, unless ``how`` is ``left``."""
    return readings.join(calendar.select("tick", "ts", "hour_start"), "tick", how)


def get_current_readings_with_time(
    deliveries: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Combine :func:`current_readings` and :func:`with_timestamps` for zones whose deliveries fit in one task.

    Deduplication uses the sort order of :func:`zone_history_window`, so later windows need no second sort.
    """
    next_tick = lead("tick").over(
        zone_history_window().orderBy("ts", "tick", *PRECEDENCE_COLUMNS)
    )
    timestamped_df = with_timestamps(finite_measures(deliveries), calendar).withColumn(
        "following", next_tick
    )
    return timestamped_df.where(~col("following").eqNullSafe(col("tick"))).drop(
        "following"
    )


def estimate_sort_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partitions needed to sort ``rows`` readings in memory, as a multiple of the core count so no core idles."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(
        1, math.ceil(min(rows / _DELIVERIES_PER_PARTITION, _MAX_PARTITIONS) / cores)
    )


def should_pack(spark: SparkSession, rows: int) -> bool:
    """Return whether ``rows`` readings aggregate faster as :mod:`~chargetide.functions.packs` than with window functions."""
    return rows >= int(spark.conf.get(MIN_PACKED_ROWS_CONF, str(_DEFAULT_PACKED_ROWS)))


def with_zone_features(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Join the zone attributes and derive utilization, overflow queue and density from them.

    The zone table grows with the data, so Spark decides from its size whether to broadcast it.
    """
    return with_ratios(
        readings.join(zones.select("zone_id", *ZONE_ATTRIBUTES), "zone_id", "left")
    )


def with_ratios(readings: DataFrame) -> DataFrame:
    """Add utilization, overflow queue and density. They compress poorly, so recompute them after a shuffle."""
    utilization = try_divide("occupancy", "capacity")
    return readings.withColumns(
        {
            "utilization": utilization,
            "queue_length_proxy": greatest(utilization - 1, lit(0.0)),
            "occupancy_density": zero_if_null(try_divide("occupancy", "area")),
        }
    )


def zone_history_window() -> WindowSpec:
    """Return a window over each zone's readings in time order. Its size is bounded by the number of calendar ticks."""
    return Window.partitionBy("zone_id", "network_id").orderBy("ts", "tick")


def rolling_volume() -> Column:
    """Return the mean of the non-null volumes in a zone's last 36 readings, regardless of time gaps.

    Spark recomputes a sliding frame for every row. Counts subtract exactly, so they use the difference of two
    cumulative frames instead, which halves the cost. Sums cannot: one spike would reduce the precision of all later means.
    """
    window = zone_history_window()
    start = Window.unboundedPreceding
    total = F.sum(zero_if_null("volume")).over(
        window.rowsBetween(1 - ROLLING_WINDOW_READINGS, 0)
    )
    running_count, expired_count = (
        count("volume").over(window.rowsBetween(start, end))
        for end in (0, -ROLLING_WINDOW_READINGS)
    )
    return try_divide(total, running_count - expired_count).alias("rolling_3h_volume")


@dataclass(frozen=True)
class ZoneFeed:
    """Raw reading deliveries with their zone and calendar dimension tables.

    A single shuffle by zone serves deduplication, the join to the zone table and every downstream
    per-zone window or aggregate. Row counts over the two id columns are collected first, to size
    that shuffle and detect skew. Skewed zones are instead partially deduplicated map-side and
    shuffled by the full reading key, which spreads each such zone across all tasks.

    If ``stored_by_zone`` is set, readings are already deduplicated and partitioned, so they need no row counts or shuffle.
    """

    deliveries: DataFrame
    zones: DataFrame
    calendar: DataFrame
    resolve: skew.Plan = current_readings
    stored_by_zone: bool = False

    @cached_property
    def _zone_counts(self) -> DataFrame:
        return checkpoint(self.deliveries.groupBy(*ZONE_KEYS).count())

    @cached_property
    def _census(self) -> Row:
        counts_df = self._zone_counts.groupingSets(
            [["zone_id"], ["network_id"]], *ZONE_KEYS
        ).agg(F.sum("count").alias("deliveries"), count("*").alias("zones"))
        is_network_total = col("zone_id").isNull()
        threshold = skew.group_limit(self.deliveries.sparkSession)
        is_skewed_network = is_network_total & (col("deliveries") > threshold)
        # Each skewed network has more than `threshold` zones or deliveries, so there are few enough to collect.
        return counts_df.agg(
            zero_if_null(F.max(when(~is_network_total, col("deliveries")))).alias(
                "busiest_zone_deliveries"
            ),
            zero_if_null(F.sum(when(is_network_total, col("deliveries")))).alias(
                "all_deliveries"
            ),
            zero_if_null(F.sum(when(is_network_total, col("zones")))).alias(
                "all_zones"
            ),
            zero_if_null(F.max(when(is_network_total, col("zones")))).alias(
                "largest_network_zones"
            ),
            zero_if_null(F.max(when(is_network_total, col("deliveries")))).alias(
                "busiest_network_deliveries"
            ),
            collect_list(when(col("zones") > threshold, col("network_id"))).alias(
                "crowded_networks"
            ),
            collect_list(
                when(is_skewed_network, struct("network_id", "deliveries"))
            ).alias("busy_networks"),
        ).first()

    @cached_property
    def crowded_zones(self) -> Column | None:
        """A predicate matching zones whose delivery count exceeds the skew threshold, or None if there are none."""
        threshold = skew.group_limit(
            self.deliveries.sparkSession, self._census.all_deliveries
        )
        if self._census.busiest_zone_deliveries <= threshold:
            return None
        return skew.find_groups_larger_than(threshold, self.deliveries, ["zone_id"])

    def crowded_series(self, keys: Keys = NETWORK_KEYS) -> Column | None:
        """Return a predicate matching series whose zone count may exceed the skew threshold, or None if there are none."""
        if "network_id" not in keys:
            return (
                lit(True)
                if self._census.all_zones
                > skew.group_limit(self.deliveries.sparkSession)
                else None
            )
        skewed_networks = self._census.crowded_networks
        return col("network_id").isin(skewed_networks) if skewed_networks else None

    def has_small_hours(self, keys: Keys = NETWORK_KEYS) -> bool:
        """Return whether each series-hour's readings fit in one task. False for pooled series, which have too few hours."""
        stats = self._census
        threshold = skew.group_limit(self.deliveries.sparkSession)
        if "network_id" not in keys:
            return False
        if stats.busiest_network_deliveries <= threshold:
            return True
        (max_ticks_per_hour,) = (
            self.calendar.groupBy("hour_start")
            .count()
            .agg(zero_if_null(F.max("count")))
            .first()
        )
        return stats.largest_network_zones * max_ticks_per_hour <= threshold

    def suits_packs(self, keys: Keys = ZONE_KEYS) -> bool:
        """Return whether :func:`should_pack` holds and one task can hold a value for every zone of any series."""
        stats = self._census
        spark = self.deliveries.sparkSession
        max_zones = (
            1
            if "zone_id" in keys
            else stats.largest_network_zones if keys else stats.all_zones
        )
        fits_in_task = set(keys) <= set(
            ZONE_KEYS
        ) and max_zones <= _VALUES_PER_ROW * skew.group_limit(spark)
        return fits_in_task and should_pack(spark, stats.all_deliveries)

    def _bucket(self, keys: Keys) -> Column:
        """Hash each series that fits in one task to one bucket. Salt larger series across negative buckets by size."""
        num_partitions = self.partitions()
        skewed_networks = self._census.busy_networks
        num_buckets = num_partitions * max(
            1,
            math.ceil(
                self._census.all_deliveries / num_partitions / _DELIVERIES_PER_BUCKET
            ),
        )
        if not keys:
            return -1 - pmod(F.hash(*ZONE_KEYS), num_buckets)
        bucket = unsalted_bucket = pmod(F.hash(*keys), num_buckets)
        # Salt counts are rounded up to powers of two, so a few branches cover any number of networks.
        networks_by_salt_count = defaultdict(list)
        for network_id, delivery_count in [] if "zone_id" in keys else skewed_networks:
            networks_by_salt_count[
                2 ** max(1, (delivery_count // _DELIVERIES_PER_BUCKET).bit_length())
            ].append(network_id)
        for salt_count, network_ids in networks_by_salt_count.items():
            needs_salt = coalesce(
                col("network_id").isin(network_ids), isnull("network_id")
            )
            bucket = when(
                needs_salt,
                -1
                - (unsalted_bucket + pmod(F.hash(*ZONE_KEYS), salt_count))
                % num_buckets,
            ).otherwise(bucket)
        return bucket

    def fold_packs(
        self,
        fold: Callable,
        schema: StructType,
        keys: Keys,
        measures: Keys = MEASURE_COLUMNS,
    ) -> DataFrame:
        """Pack the readings of known ticks map-side, shuffle the packs once, and apply ``fold`` to each partition.

        Zone attributes are unioned into the same shuffle, so no join has to shuffle the readings again.
        The zones of a series, identified by ``keys``, are co-located unless it is too large for one task.
        """
        deliveries = self.deliveries
        bucket = self._bucket(keys).alias("bucket")
        num_partitions = self.partitions()
        if self.stored_by_zone:
            readings, extra_columns = deliveries, {}
        elif self.resolve is current_readings:
            readings = skew.route_by_group_size(
                deliveries, self.crowded_zones, finite_measures, current_readings
            )
            extra_columns = {
                "received_at": coalesce(unix_micros("received_at"), lit(-(2**63)))
            }
        else:
            readings, extra_columns = self.current(), {}
        record_dtype = np.dtype(
            [
                *((name, "i8") for name in ("moment", *extra_columns)),
                *((name, "f8") for name in measures),
            ]
        )

        # The calendar is small (105,120 rows a year), so a global window and a broadcast are safe.
        time_key = shiftleft(hours_since_epoch("hour_start"), 32) + dense_rank().over(
            Window.orderBy("ts", "tick")
        )
        time_keyed_df = readings.join(
            broadcast(self.calendar.select("tick", time_key.alias("moment"))), "tick"
        )
        packed_df = (
            time_keyed_df.withColumns(extra_columns)
            .select(bucket, *ZONE_KEYS, *record_dtype.names)
            .mapInArrow(partial(packs.packed, record=record_dtype), packs.PACK_SCHEMA)
        )
        attributes_df = self.zones.select("zone_id", *ZONE_ATTRIBUTES)
        bucketed_zones_df = self._zone_counts.select(bucket, *ZONE_KEYS).join(
            attributes_df, "zone_id", "left"
        )
        return (
            packed_df.unionByName(bucketed_zones_df, allowMissingColumns=True)
            .repartitionById(num_partitions, pmod("bucket", lit(num_partitions)))
            .sortWithinPartitions(
                "bucket", *dict.fromkeys([*keys, "zone_id", "network_id"])
            )
            .mapInArrow(
                partial(fold, record=record_dtype, schema=to_arrow_schema(schema)),
                schema,
            )
        )

    def current(self, enrich: skew.Plan = lambda readings: readings) -> DataFrame:
        """Deduplicate by network, zone and tick, then apply the per-zone ``enrich`` steps, which reuse the shuffle."""
        if self.stored_by_zone:
            return enrich(self.deliveries)
        return skew.route_by_group_size(
            self.deliveries,
            self.crowded_zones,
            lambda unskewed_df: enrich(
                self.resolve(unskewed_df.repartition(self.partitions(), "zone_id"))
            ),
            lambda skewed_df: enrich(self.resolve(skewed_df)),
        )

    def timed(self) -> DataFrame:
        """Return the current readings of known ticks, with timestamps and rolling volume."""
        return self._timed(lambda readings: readings.select("*", rolling_volume()))

    def timed_features(self) -> DataFrame:
        """Return :meth:`timed` with zone features. The optimizer prunes the rolling window if it is unused."""
        return self._timed(
            lambda readings: with_zone_features(
                readings.select("*", rolling_volume()), self.zones
            )
        )

    def all_features(self) -> DataFrame:
        """Return every current reading with its zone features; ``ts`` is null for an unknown tick."""
        features_df = self.current(
            lambda readings: with_zone_features(readings, self.zones)
        )
        return with_timestamps(features_df, self.calendar, "left")

    def partitions(self, extra_rows: int = 0) -> int:
        """Return :func:`estimate_sort_partitions` for the delivery count plus ``extra_rows``."""
        return estimate_sort_partitions(
            self.deliveries.sparkSession, self._census.all_deliveries + extra_rows
        )

    def _timed(self, enrich: skew.Plan) -> DataFrame:
        def deduplicate_before_join(deliveries: DataFrame) -> DataFrame:
            return enrich(with_timestamps(self.resolve(deliveries), self.calendar))

        def deduplicate_with_single_sort(deliveries: DataFrame) -> DataFrame:
            return enrich(
                get_current_readings_with_time(
                    deliveries.repartition(self.partitions(), "zone_id"), self.calendar
                )
            )

        if self.stored_by_zone or self.resolve is not current_readings:
            return self.current(
                lambda readings: enrich(with_timestamps(readings, self.calendar))
            )
        return skew.route_by_group_size(
            self.deliveries,
            self.crowded_zones,
            deduplicate_with_single_sort,
            deduplicate_before_join,
        )
