"""Convergence detection for tuning runs.

A step is *stable* if it ends a full rolling window in which gain, parameters and utilization stay
within their tolerances and the queue stays below its baseline. A run has *converged* once the number
of consecutive stable steps reaches the window size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    lag,
    lit,
    stack,
    stddev_pop,
    struct,
    var_pop,
    when,
)

from chargetide.columns import NETWORK_KEYS, Keys
from chargetide.frames import alias_columns, cumulative_window
from chargetide.functions.checks import all_of
from chargetide.settings import DEFAULTS, PARAMETERS, Settings

_STABILITY_CHECKS = (
    "revenue_stable",
    "parameters_stable",
    "utilization_healthy",
    "queue_reduced",
)


def _with_stability(
    outcomes: DataFrame, keys: Keys, settings: Settings, window_size: int
) -> DataFrame:
    """Add rolling ``measures`` over ``window_size`` steps, the four stability checks and the stable ``streak``."""
    step_window = Window.partitionBy(*keys).orderBy("step")
    rolling_window = step_window.rowsBetween(1 - window_size, 0)
    change_window = step_window.rowsBetween(2 - window_size, 0)
    parameter_change = greatest(
        *(F.abs(col(name) - lag(name).over(step_window)) for name in PARAMETERS)
    )
    metrics = {
        "gain_variance": var_pop("revenue_gain_pct").over(rolling_window),
        "max_parameter_change": F.max("move").over(change_window),
        "utilization_std": stddev_pop("utilization_new").over(rolling_window),
        "utilization_max": F.max("utilization_new").over(rolling_window),
        "queue_mean": avg("q_actual").over(rolling_window),
    }
    metrics_col = col("measures")
    row_number = col("place")
    is_utilization_stable = (
        metrics_col["utilization_std"] < settings.max_utilization_std
    )
    queue_target = settings.max_queue_ratio * col("baseline_queue")
    checks = (
        metrics_col["gain_variance"] < settings.max_gain_variance,
        metrics_col["max_parameter_change"] < settings.max_parameter_change,
        is_utilization_stable
        & (metrics_col["utilization_max"] < settings.max_utilization),
        queue_target.isNull() | (metrics_col["queue_mean"] < queue_target),
    )
    is_stable = (row_number >= window_size) & all_of(map(col, _STABILITY_CHECKS))
    last_unstable_row = F.max(when(is_stable, None).otherwise(row_number)).over(
        cumulative_window(keys, "step")
    )
    return (
        outcomes.withColumns(
            {"move": parameter_change, "place": F.row_number().over(step_window)}
        )
        .withColumn("measures", struct(*alias_columns(metrics)))
        .withColumns(dict(zip(_STABILITY_CHECKS, checks)))
        .withColumn("streak", (row_number - last_unstable_row).cast("long"))
    )


def stop_at_convergence(
    outcomes: DataFrame,
    keys: Keys = NETWORK_KEYS,
    settings: Settings = DEFAULTS,
    max_steps: int = 0,
) -> DataFrame:
    """Flag the step at which each series converges, and drop the steps after it.

    Convergence requires at least ``2 * convergence_window - 1`` steps. The stability checks are skipped if
    ``max_steps``, the length of the longest series (0 if unknown), is below that.
    """
    window_size = settings.convergence_window
    if 0 < max_steps < 2 * window_size - 1:
        return outcomes.withColumn("converged", lit(False))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_stability(outcomes, keys, settings, window_size)
        .select(*outcomes.columns, (col("streak") >= window_size).alias("converged"))
        .withColumn("converged_before", count_if("converged").over(preceding_window))
        .filter(col("converged_before") == 0)
        .drop("converged_before")
    )


def compute_stability_checks(
    outcomes: DataFrame, keys: Keys = NETWORK_KEYS, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rolling metrics, the four checks and the stable streak for each step that ends a full window."""
    window_size = settings.convergence_window
    stability_df = _with_stability(outcomes, keys, settings, window_size).filter(
        col("place") >= window_size
    )
    metric_cols = (
        F.round(f"measures.{name}", 12).alias(name)
        for name in stability_df.schema["measures"].dataType.names
    )
    return stability_df.select(
        *keys, "step", *metric_cols, *_STABILITY_CHECKS, "streak"
    )


def find_convergence_points(
    outcomes: DataFrame,
    window_sizes: Sequence[int],
    keys: Keys = NETWORK_KEYS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return stability statistics and the step and parameters at convergence, per series and window size."""
    stack_args = []
    for window_size in window_sizes:
        outcomes = _with_stability(
            outcomes, keys, settings, window_size
        ).withColumnRenamed("streak", f"streak_{window_size}")
        stack_args += [lit(window_size), col(f"streak_{window_size}")]
    unpivoted_streaks = stack(lit(len(window_sizes)), *stack_args).alias(
        "window_size", "streak"
    )
    streak = col("streak")
    convergence_point = F.min(
        when(streak >= col("window_size"), struct("step", *PARAMETERS))
    )
    return (
        outcomes.select(*keys, "step", *PARAMETERS, unpivoted_streaks)
        .groupBy(*keys, "window_size")
        .agg(
            count_if(streak > 0).alias("stable_steps"),
            F.max(streak).alias("longest_streak"),
            convergence_point["step"].alias("converged_step"),
            *(convergence_point[name].alias(name) for name in PARAMETERS),
        )
    )
