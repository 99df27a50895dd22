"""Approximate quantiles at reading grain, using mergeable sketches whose size is independent of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    to_date,
)

from chargetide.columns import NETWORK_KEYS, Keys
from chargetide.frames import cumulative_window
from chargetide.functions.numeric import finite_or_null
from chargetide.operators.pricing import THRESHOLD_QUANTILES
from chargetide.operators.readings import MEASURE_COLUMNS
from chargetide.operators.statistics import QUARTILES, unpivot_values, summarize_values
from chargetide.operators.utilization import BUSY_QUANTILE, blend_utilization

# Both keep the rank error well below 1%: at most 0.1% for percentile_approx, and about 0.3% for KLL sketches.
_PERCENTILE_ACCURACY = 1_000
_KLL_SIZE = 1_024


def approx_blended_utilization(features: DataFrame) -> DataFrame:
    """Compute blended utilization across all zones per tick, from an exact mean and an approximate quantile."""
    tick_stats = (
        features.filter(isnotnull("utilization"))
        .groupBy("tick")
        .agg(
            count("*").alias("zones_used"),
            avg("utilization").alias("zone_mean"),
            percentile_approx("utilization", BUSY_QUANTILE, _PERCENTILE_ACCURACY).alias(
                "zone_p90"
            ),
        )
    )
    return tick_stats.select("*", blend_utilization())


def approx_thresholds_to_date(
    features: DataFrame, keys: Keys = NETWORK_KEYS
) -> DataFrame:
    """Estimate the quartiles of each series' zone utilization over all readings up to each date.

    Readings are aggregated into daily sketches, which are then merged over a cumulative window.
    """
    to_date_window = cumulative_window(keys, "as_of_date")
    cumulative_sketches = (
        features.filter(isnotnull("utilization"))
        .groupBy(*keys, to_date("ts").alias("as_of_date"))
        .agg(
            count("*").alias("readings"),
            kll_sketch_agg_double("utilization", _KLL_SIZE).alias("sketch"),
        )
        .withColumns(
            {
                "readings": F.sum("readings").over(to_date_window),
                "sketch": kll_merge_agg_double("sketch", _KLL_SIZE).over(
                    to_date_window
                ),
            }
        )
    )
    thresholds = (
        kll_sketch_get_quantile_double("sketch", lit(quantile)).alias(name)
        for name, quantile in THRESHOLD_QUANTILES.items()
    )
    return cumulative_sketches.select(*keys, "as_of_date", "readings", *thresholds)


def approx_describe_inputs(deliveries: DataFrame, raw_sessions: DataFrame) -> DataFrame:
    """Compute summary statistics of finite raw measures per network, including duplicate and superseded rows."""
    values = unpivot_values(deliveries, NETWORK_KEYS, MEASURE_COLUMNS).unionByName(
        unpivot_values(raw_sessions, NETWORK_KEYS, ["kwh_delivered"])
    )
    quartiles = percentile_approx(
        "value", list(QUARTILES.values()), _PERCENTILE_ACCURACY
    )
    return summarize_values(
        values.filter(finite_or_null(col("value")).isNotNull()), NETWORK_KEYS, quartiles
    )
