"""Exact computations on skewed groups that may be too large for one task.

A group is *skewed* if its row count exceeds ``spark.chargetide.maxGroupRows``, or exceeds both a tenth
of that limit and the average partition size. Operators count rows first and pass the result as ``crowded``:
a predicate matching all rows of skewed groups, or None if there are none. Regular groups use the
cheaper plan of one task per group; only skewed groups incur the cost of being split across tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    isnotnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from chargetide.columns import Keys
from chargetide.frames import get_shuffle_partitions, cumulative_window
from chargetide.functions.numeric import zero_if_null
from chargetide.sources.storage import materialize

MAX_GROUP_ROWS_CONF = "spark.chargetide.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 1_000_000

# With more skewed groups than this, treat all groups as skewed instead of listing them in the predicate.
_MAX_LISTED_GROUPS = 1_000

Plan = Callable[[DataFrame], DataFrame]


def group_limit(spark: SparkSession, total_rows: float = float("inf")) -> float:
    """Return the row count above which a group is skewed, given the table's ``total_rows`` if known."""
    max_group_rows = int(
        spark.conf.get(MAX_GROUP_ROWS_CONF, str(_DEFAULT_MAX_GROUP_ROWS))
    )
    return min(
        max_group_rows,
        max(max_group_rows / 10, total_rows / get_shuffle_partitions(spark)),
    )


def find_skewed_groups(df: DataFrame, keys: Keys) -> Column | None:
    """Return a predicate matching skewed groups, or None if there are none. Reads only the key columns."""
    return count_rows_and_find_skew(df, keys)[1]


def count_rows_and_find_skew(df: DataFrame, keys: Keys) -> tuple[int, Column | None]:
    """Return the total row count and the :func:`find_skewed_groups` predicate, reusing the same count."""
    max_group_size, total_rows = (
        df.groupBy(*keys)
        .count()
        .agg(zero_if_null(F.max("count")), zero_if_null(F.sum("count")))
        .first()
    )
    threshold = group_limit(df.sparkSession, total_rows)
    return total_rows, (
        find_groups_larger_than(threshold, df, keys)
        if max_group_size > threshold
        else None
    )


def find_groups_larger_than(threshold: float, df: DataFrame, keys: Keys) -> Column:
    """Return a predicate matching groups above ``threshold`` rows. A hash collision only adds a small group."""
    key_hash = xxhash64(*keys)
    large_groups = (
        df.groupBy(key_hash.alias("digest"))
        .count()
        .filter(col("count") > threshold)
        .take(_MAX_LISTED_GROUPS + 1)
    )
    return (
        key_hash.isin([group.digest for group in large_groups])
        if len(large_groups) <= _MAX_LISTED_GROUPS
        else lit(True)
    )


def route_by_group_size(
    df: DataFrame, crowded: Column | None, default_plan: Plan, skew_plan: Plan
) -> DataFrame:
    """Apply ``skew_plan`` to skewed groups and the equivalent ``default_plan`` to the rest."""
    if crowded is None:
        return default_plan(df)
    return default_plan(df.filter(~crowded)).unionByName(skew_plan(df.filter(crowded)))


def with_running_total(
    df: DataFrame,
    keys: Keys,
    order: list[Column | str],
    weight: Column,
    output_column: str,
    crowded: Column | None,
) -> DataFrame:
    """Add the running sum of an integer ``weight`` within each group. ``order`` must have no ties.

    Skewed groups are range-partitioned into evenly sized blocks. Each block computes a local running sum,
    offset by the group's total from preceding blocks. Keys must not be null.
    """

    def sum_with_window(groups: DataFrame) -> DataFrame:
        return groups.withColumn(
            output_column, F.sum(weight).over(cumulative_window(keys, *order))
        )

    def sum_in_blocks(groups: DataFrame) -> DataFrame:
        # Range boundaries are non-deterministic, so materialize the block IDs before two plans use them.
        blocks = materialize(
            groups.repartitionByRange(*keys, *order).withColumn(
                "block", spark_partition_id()
            )
        )
        preceding_blocks = (
            Window.partitionBy(*keys)
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = (
            blocks.groupBy(*keys, "block")
            .agg(F.sum(weight).alias("block_total"))
            .select(
                *keys,
                "block",
                F.sum("block_total").over(preceding_blocks).alias("carried"),
            )
            .filter(isnotnull("carried"))
        )
        # Only a block's first group can start in an earlier block, so `offsets` has at most one row per block.
        return (
            blocks.join(broadcast(offsets), [*keys, "block"], "left")
            .withColumn(
                output_column,
                zero_if_null("carried")
                + F.sum(weight).over(cumulative_window([*keys, "block"], *order)),
            )
            .select(*groups.columns, output_column)
        )

    return route_by_group_size(df, crowded, sum_with_window, sum_in_blocks)


def compute_distributed_quantile(
    value_counts: DataFrame,
    keys: Keys,
    column: str,
    quantile: float,
    output_column: str,
) -> DataFrame:
    """Compute the exact, linearly interpolated quantile per group, splitting skewed groups across tasks.

    ``value_counts`` has one row per distinct value in a group, with its ``count``. Each group gets a
    leading offset row whose count is minus the number of values before the target position, so the
    running count first becomes positive at that position.
    """
    value = col(column)
    counts = value_counts.filter(value.isNotNull()).select(*keys, column, "count")
    target_position = (F.sum("count") - 1) * quantile
    offset_rows = counts.groupBy(*keys).agg(
        (-floor(target_position)).alias("count"),
        (target_position % 1).alias("fraction"),
    )
    counts_with_offsets = counts.unionByName(offset_rows, allowMissingColumns=True)
    is_skewed = find_skewed_groups(counts, keys)
    ranked = with_running_total(
        counts_with_offsets,
        keys,
        [value.asc_nulls_first()],
        col("count"),
        "past",
        is_skewed,
    )
    return ranked.groupBy(*keys).agg(
        interpolate_ranked_values(value, col("past"), col("fraction")).alias(
            output_column
        )
    )


def interpolate_ranked_values(
    value: Column, running_count: Column, fraction: Column
) -> Column:
    """Return an aggregate that linearly interpolates between two adjacent ranked values by ``fraction``.

    ``running_count`` counts the sorted values, offset so that it reaches 1 at the lower of the two.
    """
    lower = F.min(when(running_count > 0, value))
    upper = coalesce(F.min(when(running_count > 1, value)), lower)
    return lower + (upper - lower) * F.max(fraction)
