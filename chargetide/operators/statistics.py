"""Exact per-series descriptive statistics for the base table: summaries, histograms and correlations.

Most functions unpivot first, so that one small aggregation handles any number of columns.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    avg,
    ceil,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    stack,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from chargetide.columns import NETWORK_KEYS, Keys
from chargetide.operators.base import SESSION_COLUMNS, with_unit_ratios

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

CORRELATED_COLUMNS = (
    *SESSION_COLUMNS,
    "mean_utilization",
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "is_peak_hour",
)


def unpivot_values(df: DataFrame, keys: Keys, columns: Keys) -> DataFrame:
    """Unpivot numeric columns to long format, as ``column_name`` and ``value``."""
    doubles = df.select(*keys, *(col(column).cast("double") for column in columns))
    return doubles.unpivot(list(keys), list(columns), "column_name", "value")


def summarize_values(values: DataFrame, keys: Keys, quartiles: Column) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and ``quartiles`` of :func:`unpivot_values` output."""
    return values.groupBy(*keys, "column_name").agg(
        count("value").alias("value_count"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("value").alias("max_value"),
    )


def describe(base: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Compute summary statistics, with exact interpolated quartiles, for every non-key column.

    A series has only one row per slot, so columns are aggregated in wide format and only the summaries are unpivoted.
    """

    def summarize_column(column: str) -> Column:
        value = col(column).cast("double")
        moments = (
            avg(value).alias("mean_value"),
            F.round(stddev_samp(value), 9).alias("std_value"),
        )
        sorted_values = sort_array(collect_list(value)).alias("ranked")
        return struct(lit(column).alias("column_name"), *moments, sorted_values)

    summaries = array(
        *(summarize_column(column) for column in base.columns if column not in keys)
    ).alias("summaries")
    series_summaries = (
        base.groupBy(*keys)
        .agg(count("*").alias("series_rows"), summaries)
        .filter("series_rows > 0")
    )
    sorted_values = col("ranked")
    return series_summaries.select(*keys, inline("summaries")).select(
        *keys,
        "column_name",
        size(sorted_values).cast("long").alias("value_count"),
        "mean_value",
        "std_value",
        array_min(sorted_values).alias("min_value"),
        *(
            _sorted_array_quantile(sorted_values, quantile).alias(name)
            for name, quantile in QUARTILES.items()
        ),
        array_max(sorted_values).alias("max_value"),
    )


def _sorted_array_quantile(sorted_values: Column, quantile: float) -> Column:
    """Return the quantile of a sorted array, exactly matching the interpolation of ``percentile``."""
    target_position = (size(sorted_values) - 1) * quantile
    lower_index = floor(target_position)
    upper_index = ceil(target_position)
    lower = get(sorted_values, lower_index.cast("int"))
    upper = get(sorted_values, upper_index.cast("int"))
    return when(lower == upper, lower).otherwise(
        (upper_index - target_position) * lower
        + (target_position - lower_index) * upper
    )


def compute_histograms(
    base: DataFrame, keys: Keys = NETWORK_KEYS, bins: int = 30
) -> DataFrame:
    """Compute equal-width histograms of utilization, energy per session and revenue per session.

    The last bin includes the maximum, and a constant metric gets a range one unit wide.
    """
    metrics = {
        "utilization": "mean_utilization",
        "kwh_per_session": "kwh_per_session",
        "revenue_per_session": "revenue_per_session",
    }
    metric_window = Window.partitionBy(*keys, "metric")
    min_value = F.min("value").over(metric_window)
    max_value = F.max("value").over(metric_window)
    margin = when(min_value == max_value, 0.5).otherwise(0.0)
    low = col("low")
    range_width = col("high") - col("low")
    bin_no = col("bin_no")
    assigned_bin = least(
        floor(F.round(try_divide(bins * (col("value") - low), range_width), 6)),
        lit(bins - 1),
    )
    return (
        with_unit_ratios(base)
        .select(
            *keys,
            *(F.round(column, 9).alias(metric) for metric, column in metrics.items()),
        )
        .unpivot(list(keys), list(metrics), "metric", "value")
        .filter(isnotnull("value"))
        .withColumns({"low": min_value - margin, "high": max_value + margin})
        .groupBy(*keys, "metric", "low", "high")
        .agg(collect_list(assigned_bin).alias("filled_bins"))
        .withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1))))
        .select(
            *keys,
            "metric",
            "bin_no",
            (low + bin_no * range_width / bins).alias("bin_low"),
            (low + (bin_no + 1) * range_width / bins).alias("bin_high"),
            size(F.filter("filled_bins", lambda value_bin: value_bin == bin_no))
            .cast("long")
            .alias("slots"),
        )
    )


def compute_correlations(
    base: DataFrame, keys: Keys = NETWORK_KEYS, columns: Keys = CORRELATED_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, over rows where both are non-null.

    The result is null if either column is constant. Only the upper triangle is computed, then mirrored.
    """
    values = {column: col(column).cast("double") for column in columns}
    names = {column: lit(column) for column in columns}
    upper_triangle = list(combinations_with_replacement(columns, 2))
    pairs = stack(
        lit(len(upper_triangle)),
        *(
            field
            for a, b in upper_triangle
            for field in (names[a], names[b], values[a], values[b])
        ),
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = when(
        both_vary, try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    )
    mirrored_pairs = array_distinct(
        array(array("first", "second"), array("second", "first"))
    )
    return (
        base.select(*keys, pairs.alias("first", "second", "a", "b"))
        .withColumns(
            {"a": when(isnotnull("b"), col("a")), "b": when(isnotnull("a"), col("b"))}
        )
        .groupBy(*keys, "first", "second")
        .agg(count("a").alias("pair_count"), pearson.alias("pearson"))
        .withColumn("pair", explode(mirrored_pairs))
        .select(
            *keys,
            get("pair", 0).alias("column_a"),
            get("pair", 1).alias("column_b"),
            "pair_count",
            F.round("pearson", 9).alias("correlation"),
            F.round(F.pow("pearson", 2), 9).alias("r_squared"),
        )
    )
