"""Shared model utilities: feature vectors, and fitting with a fallback for empty training data."""

from collections.abc import Iterable

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import array, coalesce

from chargetide.functions.numeric import finite_or_null, zero_if_null


def feature_array(features: Iterable[Column]) -> Column:
    """Assemble the features into a float array, replacing null and non-finite values with 0.

    Casting to single precision drops floating-point noise from distributed sums, so reruns get the same input.
    """
    return array(
        *(
            zero_if_null(finite_or_null(feature.cast("float"))).cast("float")
            for feature in features
        )
    )


def feature_vector(features: Iterable[Column]) -> Column:
    """Return :func:`feature_array` as an MLlib vector."""
    return array_to_vector(feature_array(features))


def preceding_rows_window(*partition_cols: Column | str, order: str) -> WindowSpec:
    """Return a window over all preceding rows of a partition, excluding the current row to avoid target leakage."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def fit_and_predict(
    estimator: Estimator,
    train_df: DataFrame,
    test_df: DataFrame,
    prediction: Column,
    fallback: Column,
) -> DataFrame:
    """Fit on ``train_df`` and add ``estimate`` to ``test_df`` by evaluating ``prediction`` on the model output.

    Uses ``fallback`` if there are no training rows, or where the prediction is null or non-finite.
    """
    if train_df.isEmpty():
        return test_df.withColumn("estimate", fallback)
    return (
        estimator.fit(train_df)
        .transform(test_df)
        .withColumn("estimate", coalesce(finite_or_null(prediction), fallback))
    )
