"""Hourly utilization analysis: volatility by period of the day, and errors in planners' outlooks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    hour,
    percentile,
    rank,
    row_number,
    sort_array,
    sqrt,
    stddev_samp,
    to_date,
    when,
)

from chargetide.columns import NETWORK_KEYS, SLOT_KEYS, Keys
from chargetide.functions.clock import local_slot_columns
from chargetide.functions.tariff import select_regime
from chargetide.operators.zones import lag_by_hours, filter_measured_hours
from chargetide.settings import DEFAULTS, Settings


def compute_period_volatility(
    hourly_df: DataFrame, keys: Keys = NETWORK_KEYS
) -> DataFrame:
    """Compute the mean and volatility of utilization in each series' peak, shoulder and off-peak hours.

    Peak hours are at or above the upper quartile of the 24 hourly means; off-peak hours are at or below the lower.
    """
    hour_window = Window.partitionBy(*keys).orderBy("hour_of_day")
    is_first_row_of_hour = row_number().over(hour_window) == rank().over(hour_window)
    hourly_mean = col("usual")
    quartiles = col("quartiles")
    period = (
        when(hourly_mean >= quartiles[1], "peak")
        .when(hourly_mean <= quartiles[0], "off_peak")
        .otherwise("shoulder")
    )
    return (
        filter_measured_hours(hourly_df)
        .withColumns(
            {
                "change": F.abs(col("utilization") - lag_by_hours(1, keys)),
                "hour_of_day": hour("hour_start"),
            }
        )
        .withColumn(
            "usual",
            F.round(
                avg("utilization").over(Window.partitionBy(*keys, "hour_of_day")), 6
            ),
        )
        .withColumn("counted_once", when(is_first_row_of_hour, hourly_mean))
        .withColumn(
            "quartiles",
            percentile("counted_once", [0.25, 0.75]).over(Window.partitionBy(*keys)),
        )
        .groupBy(*keys, period.alias("day_period"))
        .agg(
            sort_array(collect_set("hour_of_day")).alias("hours_of_day"),
            count("*").alias("hours_used"),
            avg("utilization").alias("utilization_mean"),
            stddev_samp("utilization").alias("utilization_std"),
            avg("change").alias("mean_hourly_change"),
        )
    )


def compute_outlook_errors(
    hourly_df: DataFrame, outlooks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute error metrics for the latest outlooks against actual hourly utilization, per network and date."""
    actual = F.round("utilization", 9)
    predicted = col("u_pred")
    error = predicted - actual
    return (
        filter_measured_hours(hourly_df)
        .withColumns(local_slot_columns("hour_start"))
        .join(
            outlooks.select(*NETWORK_KEYS, *SLOT_KEYS, "u_pred"),
            [*NETWORK_KEYS, *SLOT_KEYS],
        )
        .groupBy(*NETWORK_KEYS, to_date("hour_start").alias("usage_date"))
        .agg(
            count("*").alias("hours_used"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            count_if(
                select_regime(predicted, settings) != select_regime(actual, settings)
            ).alias("regime_misses"),
        )
    )
