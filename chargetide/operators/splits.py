"""Split each series' slots into training and test sets of exact sizes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    dense_rank,
    format_string,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    when,
    xxhash64,
)

from chargetide.columns import NETWORK_KEYS, Keys
from chargetide.frames import position
from chargetide.functions.numeric import floor_fraction
from chargetide.functions.tariff import (
    OVERLOADED_THRESHOLD,
    UNDERUSED_THRESHOLD,
    classify_utilization,
)
from chargetide.settings import DEFAULTS, Settings

TRAIN = "train"
TEST = "test"

# A series that would have fewer test rows is excluded from the split output.
MIN_TEST_ROWS = 10


def _has_enough_test_rows(row_count: Column, settings: Settings) -> Column:
    return row_count - floor_fraction(row_count, settings.train_ratio) >= MIN_TEST_ROWS


def _with_split_sizes(slots: DataFrame, keys: Keys, settings: Settings) -> DataFrame:
    row_count = col("series_rows")
    return (
        slots.withColumn("series_rows", count("*").over(Window.partitionBy(*keys)))
        .filter(_has_enough_test_rows(row_count, settings))
        .withColumn("train_rows", floor_fraction(row_count, settings.train_ratio))
    )


def too_small(
    base: DataFrame,
    count_column: str,
    keys: Keys = NETWORK_KEYS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the series with too few non-null ``count_column`` values to split, with the rejection reason."""
    sizes = base.groupBy(*keys).agg(count(count_column).alias("rows"))
    reason = format_string(f"%d rows leave fewer than {MIN_TEST_ROWS} to test", "rows")
    return sizes.filter(~_has_enough_test_rows(col("rows"), settings)).select(
        *keys, reason.alias("reason")
    )


def chronological_split(
    base: DataFrame, keys: Keys = NETWORK_KEYS, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each series' earlier slots to training and later slots to test; ``step`` restarts in each split."""
    row_index = position(keys, "time_step")
    train_rows = col("train_rows")
    return _with_split_sizes(base, keys, settings).select(
        *base.columns,
        when(row_index < train_rows, TRAIN).otherwise(TEST).alias("split_name"),
        when(row_index < train_rows, row_index)
        .otherwise(row_index - train_rows)
        .alias("step"),
    )


def stratified_split(
    base: DataFrame, keys: Keys = NETWORK_KEYS, settings: Settings = DEFAULTS
) -> DataFrame:
    """Randomly split each series' slots with non-null utilization, stratified by low, middle and high utilization.

    Training rows are allocated to strata by the largest remainder method. Sampling uses a seeded hash of
    the row key, so it is independent of row order and of other series, and is deterministic across retries.
    """
    quota_numerator = col("train_rows") * col("stratum_rows")
    remainder = quota_numerator % col("series_rows")
    floor_quota = (quota_numerator - remainder) / col("series_rows")
    unallocated_rows = col("train_rows") - F.sum(
        when(col("draw") == 0, floor_quota)
    ).over(Window.partitionBy(*keys))
    remainder_rank = dense_rank().over(
        Window.partitionBy(*keys).orderBy(remainder.desc(), "stratum")
    )
    quota = floor_quota + (remainder_rank <= unallocated_rows).cast("int")
    return (
        _with_split_sizes(base.filter(isnotnull("mean_utilization")), keys, settings)
        .withColumn(
            "stratum",
            classify_utilization(
                col("mean_utilization"), UNDERUSED_THRESHOLD, OVERLOADED_THRESHOLD
            ),
        )
        .withColumn(
            "stratum_rows", count("*").over(Window.partitionBy(*keys, "stratum"))
        )
        .withColumn(
            "draw",
            position(
                [*keys, "stratum"], xxhash64(lit(settings.seed), *keys, "time_step")
            ),
        )
        .select(
            *base.columns,
            "stratum",
            when(col("draw") < quota, TRAIN).otherwise(TEST).alias("split_name"),
        )
    )


def find_first_test_period(periods: DataFrame, settings: Settings = DEFAULTS) -> int:
    """Return the first distinct hour or day number after the training fraction, or 0 if there is none."""
    distinct_periods = sort_array(collect_set(periods.columns[0]))
    first_test_period = get(
        distinct_periods,
        floor_fraction(size(distinct_periods), settings.train_ratio).cast("int"),
    )
    return periods.agg(first_test_period).first()[0] or 0
