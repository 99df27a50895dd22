"""DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from chargetide.columns import Keys


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer detect it and prune downstream operators."""
    return spark.createDataFrame([], schema).limit(0)


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from literals, without running a Python task."""
    return spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [expression.alias(name) for name, expression in columns.items()]


def cumulative_window(keys: Keys, *order: Column | str) -> WindowSpec:
    """Return a window from the start of the partition up to and including the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def position(keys: Keys, *order: Column | str) -> Column:
    """Return the zero-based row number within each window partition."""
    return row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long") - 1


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def deal_out(rows: DataFrame, keys: Keys) -> DataFrame:
    """Repartition by key with a fixed count, so AQE does not coalesce small but CPU-heavy partitions."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def get_latest_by_key(rows: DataFrame, keys: Keys, precedence: Keys) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``precedence`` values. Nulls sort lowest.

    Using an aggregate removes duplicates map-side before the shuffle, however often a key repeats.
    """
    value_columns = [
        column for column in rows.columns if column not in (*keys, *precedence)
    ]
    latest_df = rows.groupBy(*keys).agg(
        F.max(struct(*precedence, *value_columns)).alias("winner")
    )
    return latest_df.select(
        *(column if column in keys else f"winner.{column}" for column in rows.columns)
    )


def evaluated_once(rows: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown on an expensive column so it is evaluated once. The rows are unchanged.

    Spark pushes a filter below a projection by inlining the projected expression, so a parser
    would run once for every filter on its result. Filters on a generator's output are not pushed down.
    """
    return rows.withColumn(column, explode(array(column)))


def filter_segment(rows: DataFrame, **wanted: object) -> DataFrame:
    """Keep rows whose columns equal the given values, e.g. ``filter_segment(base, is_peak_hour=1)``."""
    for column, value in wanted.items():
        rows = rows.filter(col(column) == value)
    return rows


def compute_checksum(rows: DataFrame) -> str:
    """Compute an order-independent checksum of the rows for change detection."""
    row_hash = xxhash64(to_json(struct("*"), {"timeZone": "UTC"}))
    row_count, hash_sum = rows.agg(
        count("*"), F.sum(row_hash.cast("decimal(28)"))
    ).first()
    return f"{row_count}:{hash_sum}"
