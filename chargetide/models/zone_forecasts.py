"""Zone-level forecasts: day-ahead utilization and next-hour congestion probability.

Features are computed from each zone's history with backward-looking windows. A single linear model
for all zones then learns their weights, so training takes few passes regardless of the number of zones.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, get, isnotnull, lit

from chargetide.columns import ZONE_KEYS
from chargetide.functions.clock import local_slot_columns, hours_since_epoch, is_weekend
from chargetide.functions.numeric import clamp, clip, zero_if_null
from chargetide.functions.tariff import OVERLOADED_THRESHOLD
from chargetide.models.fitting import (
    preceding_rows_window,
    feature_vector,
    fit_and_predict,
)
from chargetide.operators.splits import find_first_test_period
from chargetide.operators.zones import lag_by_hours, filter_measured_hours
from chargetide.settings import DEFAULTS, Settings
from chargetide.sources.storage import materialize

_RIDGE_PENALTY = 1e-4


def _is_test_hour(calendar: DataFrame, settings: Settings) -> Column:
    return col("hour_no") >= find_first_test_period(
        calendar.select(hours_since_epoch("hour_start").alias("hour_no")), settings
    )


def _with_historical_means(hours: DataFrame) -> DataFrame:
    """Add a zone's mean ``level`` for this hour of day, over all earlier days and over earlier days of the same type."""
    return hours.withColumns(
        {
            "same_hour": avg("level").over(
                preceding_rows_window(*ZONE_KEYS, "hour_of_day", order="hour_no")
            ),
            "same_day_type": avg("level").over(
                preceding_rows_window(
                    *ZONE_KEYS, "hour_of_day", "is_weekend", order="hour_no"
                )
            ),
        }
    )


def _prepare_hourly_levels(hours: DataFrame) -> DataFrame:
    """Return measured hours with slot columns and a ``level`` clamped to [0, 1], so bad counts cannot dominate a fit."""
    slot_cols = local_slot_columns("hour_start")
    level = clamp(col("utilization"), 0.0, 1.0)
    return filter_measured_hours(hours).withColumns(
        {
            **slot_cols,
            "is_weekend": is_weekend(slot_cols["day_of_week"]),
            "level": level,
        }
    )


def day_ahead_forecast(
    hours: DataFrame, calendar: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train on the calendar's earlier hours and predict the later ones, using features lagged by at least a day."""
    window = Window.partitionBy(*ZONE_KEYS).orderBy("hour_no")
    lag_features = {
        "u_naive": lag_by_hours(24),
        "last_day": avg("level").over(window.rangeBetween(-47, -24)),
        "long_run": avg("level").over(
            window.rangeBetween(Window.unboundedPreceding, -24)
        ),
    }
    history_df = _with_historical_means(
        _prepare_hourly_levels(hours).withColumns(lag_features)
    )
    columns = (
        "hour_start",
        "hour_no",
        "is_weekend",
        "utilization",
        "level",
        "same_hour",
        "same_day_type",
        *lag_features,
    )
    features_df = materialize(history_df.select(*ZONE_KEYS, *columns))
    is_test = _is_test_hour(calendar, settings)

    # Impute a missing feature from the next broader average, and finally from the training mean of all zones.
    global_mean = (
        features_df.filter(~is_test).agg(zero_if_null(avg("level"))).first()[0]
    )
    long_run = coalesce("long_run", lit(global_mean))
    same_hour = coalesce("same_hour", long_run)
    same_day_type = coalesce("same_day_type", same_hour)
    yesterday = coalesce(clip(col("u_naive"), 0.0, 1.0), same_hour)
    features = (
        long_run,
        coalesce("last_day", long_run),
        same_hour,
        same_day_type,
        yesterday,
    )

    examples = features_df.withColumn("features", feature_vector(features))
    train_df = examples.filter(~is_test & isnotnull("same_day_type"))
    model = LinearRegression(labelCol="level", regParam=_RIDGE_PENALTY, solver="normal")
    return fit_and_predict(
        model, train_df, examples.filter(is_test), col("prediction"), same_day_type
    ).select(
        *ZONE_KEYS,
        "hour_start",
        col("utilization").alias("u_actual"),
        "u_naive",
        clamp(col("estimate"), 0.0, 1.0).alias("u_pred"),
    )


def congestion_probability(
    hours: DataFrame, calendar: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict overload probability for the calendar's later hours from each zone's history up to the previous hour."""
    previous = clamp(col("u_previous"), 0.0, 1.0)
    lag_features = {
        "u_previous": lag_by_hours(1),
        "before_that": lag_by_hours(2, column="level"),
        "long_run": avg("level").over(
            preceding_rows_window(*ZONE_KEYS, order="hour_no")
        ),
    }
    mean_change = avg(col("level") - previous).over(
        preceding_rows_window(*ZONE_KEYS, "hour_of_day", order="hour_no")
    )
    same_hour = coalesce("same_hour", previous)
    features = {
        "previous": previous,
        "before_that": coalesce("before_that", previous),
        "long_run": col("long_run"),
        "same_hour": same_hour,
        "same_day_type": coalesce("same_day_type", same_hour),
        "usual_rise": zero_if_null("usual_rise"),
    }
    features_df = materialize(
        _prepare_hourly_levels(hours)
        .withColumns(lag_features)
        .filter(isnotnull("u_previous"))
        .withColumn("usual_rise", mean_change)
        .transform(_with_historical_means)
        .withColumns(
            {**features, "congested": col("utilization") > OVERLOADED_THRESHOLD}
        )
        .select(
            *ZONE_KEYS, "hour_start", "hour_no", "u_previous", "congested", *features
        )
    )

    label = col("congested").cast("double")
    examples = features_df.withColumns(
        {"features": feature_vector(map(col, features)), "label": label}
    )
    is_test = _is_test_hour(calendar, settings)
    model = LogisticRegression(
        family="binomial", regParam=_RIDGE_PENALTY, maxIter=25, tol=1e-4
    )
    probability = get(vector_to_array(col("probability")), 1)
    fallback = (previous > OVERLOADED_THRESHOLD).cast("double")
    predictions = fit_and_predict(
        model,
        examples.filter(~is_test),
        examples.filter(is_test),
        probability,
        fallback,
    )
    return predictions.select(
        *ZONE_KEYS,
        "hour_start",
        "u_previous",
        "congested",
        col("estimate").alias("congestion_prob"),
    )
