"""Next-day forecast of the energy delivered by each network."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    unix_date,
    weekday,
)

from chargetide.columns import NETWORK_KEYS, Keys
from chargetide.functions.clock import is_weekend
from chargetide.functions.numeric import finite_or_null, zero_if_null
from chargetide.models.fitting import (
    preceding_rows_window,
    feature_vector,
    fit_and_predict,
)
from chargetide.operators.splits import find_first_test_period
from chargetide.settings import DEFAULTS, Settings
from chargetide.sources.storage import materialize


def forecast_next_day_load(
    daily_df: DataFrame, keys: Keys = NETWORK_KEYS, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train on the earlier dates of a gap-free daily series and predict ``total_kwh`` for the later dates.

    Loads are normalized by each series' expanding mean, so one linear model fits both small and
    large networks. Larger networks get higher sample weights because their normalized load is less noisy.
    """
    date = col("usage_date")
    window = Window.partitionBy(*keys).orderBy("usage_date")
    day_type = is_weekend(weekday(date))
    lag_features = {
        "kwh_naive": lag("total_kwh", 7).over(window),
        "last_week": avg("total_kwh").over(window.rowsBetween(-7, -1)),
        "long_run": avg("total_kwh").over(
            preceding_rows_window(*keys, order="usage_date")
        ),
        "same_day_type": avg("total_kwh").over(
            preceding_rows_window(*keys, day_type, order="usage_date")
        ),
        "same_weekday": avg("total_kwh").over(
            preceding_rows_window(*keys, weekday(date), order="usage_date")
        ),
    }
    features_df = materialize(
        daily_df.select(*keys, "usage_date", "total_kwh").withColumns(lag_features)
    )
    is_test = unix_date(date) >= find_first_test_period(
        features_df.select(unix_date(date).alias("day_no")), settings
    )

    # Cold start: a series without history falls back to the mean first-day load in the training period.
    first_day_mean = (
        features_df.filter(~is_test & isnull("long_run"))
        .agg(zero_if_null(avg("total_kwh")))
        .first()[0]
    )
    fallback = zero_if_null(
        finite_or_null(coalesce("same_day_type", "long_run", lit(first_day_mean)))
    )
    scale = greatest(finite_or_null(coalesce("long_run", fallback)), lit(1.0))
    features = feature_vector(coalesce(name, fallback) / scale for name in lag_features)
    examples = features_df.withColumns(
        {
            "features": features,
            "label": finite_or_null(col("total_kwh") / scale),
            "scale": scale,
        }
    )

    train_df = examples.filter(~is_test & isnotnull("kwh_naive") & isnotnull("label"))
    model = LinearRegression(weightCol="scale", regParam=1e-3, solver="normal")
    return fit_and_predict(
        model,
        train_df,
        examples.filter(is_test),
        col("prediction") * col("scale"),
        fallback,
    ).select(
        *keys,
        "usage_date",
        col("total_kwh").alias("kwh_actual"),
        "kwh_naive",
        greatest("estimate", lit(0.0)).alias("kwh_pred"),
    )
