"""Accuracy metrics, business KPIs and summaries for a pricing run, computed from its outcomes and base table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from chargetide.columns import NETWORK_KEYS, Keys
from chargetide.frames import alias_columns, cumulative_window
from chargetide.functions import tariff as formulas
from chargetide.functions.numeric import zero_if_null, ratio_or_zero
from chargetide.operators.pricing import with_price
from chargetide.settings import DEFAULTS, PARAMETERS, Settings

# Final parameter values to use when the outcomes log has no column for them.
FALLBACK_PARAMETERS = {"epsilon": 0.291, "alpha": 4.0, "beta": 3.928}


def accuracy_aggregates(actual_col: str, predicted_col: str) -> dict[str, Column]:
    """Return the aggregate expressions used by :func:`compute_accuracy`."""
    error = col(predicted_col) - col(actual_col)
    mse = avg(error * error)
    has_variance = F.min(actual_col) < F.max(actual_col)
    return {
        "n_samples": count(error),
        "rmse": sqrt(mse),
        "mae": avg(F.abs(error)),
        "r2": when(has_variance, 1 - try_divide(mse, var_pop(actual_col))).otherwise(
            0.0
        ),
    }


def compute_accuracy(
    df: DataFrame,
    keys: Keys = NETWORK_KEYS,
    actual_col: str = "u_actual",
    predicted_col: str = "u_pred",
) -> DataFrame:
    """Compute RMSE, MAE and R-squared. R-squared may be negative, and is 0 if the actual values are constant."""
    return df.groupBy(*keys).agg(
        *alias_columns(accuracy_aggregates(actual_col, predicted_col))
    )


def compute_accuracy_and_gain(
    priced_df: DataFrame, keys: Keys = NETWORK_KEYS
) -> DataFrame:
    """Compute the :func:`compute_accuracy` metrics over rows with a prediction, and revenue gain over all rows."""
    revenue_gain = formulas.gain_pct(
        F.sum("revenue_new"), F.sum("revenue_baseline")
    ).alias("revenue_gain_pct")
    masked_df = priced_df.withColumn(
        "u_actual", when(isnotnull("u_pred"), col("u_actual"))
    )
    return masked_df.groupBy(*keys).agg(
        *alias_columns(accuracy_aggregates("u_actual", "u_pred")), revenue_gain
    )


def join_with_base(
    outcomes: DataFrame,
    base: DataFrame,
    keys: Keys = NETWORK_KEYS,
    on: str = "time_step",
) -> DataFrame:
    """Join each outcome to its base row. Base columns with conflicting names get the suffix ``_base``.

    ``on`` is the outcome column to join to the base table's ``time_step``. Use ``step`` only if the
    log has no better join key: it matches the correct rows only if every slot was priced.
    """
    renames = {
        name: f"{name}_base"
        for name in base.columns
        if name in outcomes.columns and name not in keys
    }
    return outcomes.join(
        base.withColumnsRenamed(renames | {"time_step": on}), [*keys, on]
    )


def _revenue_aggregates(joined_df: DataFrame, settings: Settings) -> dict[str, Column]:
    flat_tariff = float(settings.baseline_tariff)
    has_volume = "total_volume" in joined_df.columns
    volume = (
        col("total_volume")
        if has_volume
        else col("total_kwh") / settings.kwh_per_session
    )
    old_revenue = F.sum(formulas.compute_revenue(flat_tariff, volume, settings))
    new_revenue = F.sum(formulas.compute_revenue(col("p_new"), volume, settings))
    revenue_per_kwh = ratio_or_zero(
        new_revenue, F.sum(settings.kwh_per_session * volume)
    )
    return {
        "old_revenue": old_revenue,
        "new_revenue": new_revenue,
        "revenue_gain_pct": ratio_or_zero(
            100 * (new_revenue - old_revenue), old_revenue
        ),
        "pricing_efficiency_baseline": lit(flat_tariff),
        "pricing_efficiency_dynamic": revenue_per_kwh,
        "pricing_efficiency_improvement_pct": 100
        * (revenue_per_kwh - flat_tariff)
        / flat_tariff,
    }


def compute_revenue_kpis(
    joined_df: DataFrame, keys: Keys = NETWORK_KEYS, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare revenue and revenue per kWh between dynamic prices and the flat tariff, with demand held fixed."""
    return joined_df.groupBy(*keys).agg(
        *alias_columns(_revenue_aggregates(joined_df, settings))
    )


def _response_aggregates(joined_df: DataFrame, settings: Settings) -> dict[str, Column]:
    utilization = col("mean_utilization")
    new_price = col("p_new")
    sessions = (
        col("sessions_count") if "sessions_count" in joined_df.columns else lit(0)
    )
    response_rate = F.abs(
        formulas.price_response(new_price, settings.kpi_elasticity, settings)
    )
    mean_before = avg(utilization)
    mean_after = avg(
        formulas.utilization_after(
            utilization, new_price, settings.kpi_elasticity, settings
        )
    )
    return {
        "utilization_before": mean_before,
        "utilization_after": mean_after,
        "utilization_change_pct": try_divide(
            100 * (mean_after - mean_before), mean_before
        ),
        "customer_response_rate": avg(
            when(sessions > 0, 100 * response_rate).otherwise(0.0)
        ),
        "sessions_shifted_total": F.sum(response_rate * sessions),
    }


def compute_response_kpis(
    joined_df: DataFrame, keys: Keys = NETWORK_KEYS, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the change in utilization and the sessions shifted, using the fixed ``kpi_elasticity``."""
    return joined_df.groupBy(*keys).agg(
        *alias_columns(_response_aggregates(joined_df, settings))
    )


def _final_parameter_aggregates(
    outcomes: DataFrame, given: Mapping[str, float] | None = None
) -> dict[str, Column]:
    if given is not None:
        if set(given) != set(PARAMETERS):
            raise ValueError(
                f"Give all of {', '.join(PARAMETERS)} as final parameters, or none"
            )
        validated_settings = Settings(**given)
        return {
            name: lit(float(getattr(validated_settings, name))) for name in PARAMETERS
        }
    return {
        name: max_by(name, "step") if name in outcomes.columns else lit(fallback)
        for name, fallback in FALLBACK_PARAMETERS.items()
    }


def get_final_parameters(
    outcomes: DataFrame,
    keys: Keys = NETWORK_KEYS,
    given: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return the parameters used at each series' last step, unless ``given`` overrides all three."""
    return outcomes.groupBy(*keys).agg(
        F.max("step").alias("last_step"),
        *alias_columns(_final_parameter_aggregates(outcomes, given)),
    )


def reprice(
    base: DataFrame,
    parameters: DataFrame,
    keys: Keys = NETWORK_KEYS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Price every slot from its actual utilization, and add the utilization after the demand response.

    ``parameters`` is the output of :func:`get_final_parameters`.
    """
    utilization_after = formulas.utilization_after(
        col("mean_utilization"), col("p_new"), col("epsilon"), settings
    )
    slots = _join_series_values(base, parameters.select(*keys, *PARAMETERS), keys)
    return with_price(slots, "mean_utilization", settings).withColumn(
        "utilization_after", utilization_after
    )


def _join_series_values(df: DataFrame, series_df: DataFrame, keys: Keys) -> DataFrame:
    """Join a table with one row per series. Without join keys, its single row is read as a scalar subquery."""
    if keys:
        return df.join(series_df, list(keys))
    return df.withColumn("only", series_df.select(struct("*")).scalar()).select(
        *df.columns, "only.*"
    )


def compute_congestion_kpis(
    repriced_df: DataFrame, keys: Keys = NETWORK_KEYS, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the off-peak slot count and the mean peak queue before and after repricing.

    If a series has no peak slots, its queue is averaged over all slots.
    """
    is_peak = (
        col("is_peak_hour") == 1
        if "is_peak_hour" in repriced_df.columns
        else lit(False)
    )

    def count_off_peak(column: str) -> Column:
        return count_if(col(column) < settings.discount_threshold)

    def mean_peak_queue(column: str) -> Column:
        queue = formulas.queue_length(col(column))
        return coalesce(avg(when(is_peak, queue)), avg(queue))

    off_peak_before = count_off_peak("mean_utilization")
    off_peak_after = count_off_peak("utilization_after")
    queue_before = mean_peak_queue("mean_utilization")
    queue_after = mean_peak_queue("utilization_after")
    return repriced_df.groupBy(*keys).agg(
        off_peak_before.alias("off_peak_before"),
        off_peak_after.alias("off_peak_after"),
        (off_peak_after - off_peak_before).alias("off_peak_uplift"),
        ratio_or_zero(100 * (off_peak_after - off_peak_before), off_peak_before).alias(
            "off_peak_uplift_pct"
        ),
        queue_before.alias("queue_before_peak"),
        queue_after.alias("queue_after_peak"),
        (queue_before - queue_after).alias("queue_reduction"),
        ratio_or_zero(100 * (queue_before - queue_after), queue_before).alias(
            "queue_reduction_pct"
        ),
    )


def estimate_off_peak_uplift(
    repriced_df: DataFrame, keys: Keys = NETWORK_KEYS, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the sessions that discounts add in off-peak slots, using each series' learned elasticity.

    Counting slots, as :func:`compute_congestion_kpis` does, misses any gain too small to cross the threshold.
    """
    is_off_peak = col("regime") == formulas.DISCOUNT
    off_peak_sessions = when(is_off_peak, col("sessions_count"))
    demand_shift = formulas.demand_shift(
        col("regime"), col("p_new"), col("epsilon"), settings
    )
    sessions_before = zero_if_null(F.sum(off_peak_sessions))
    sessions_added = zero_if_null(F.sum(off_peak_sessions * demand_shift))
    return repriced_df.groupBy(*keys).agg(
        count_if(is_off_peak).alias("off_peak_slots"),
        sessions_before.alias("sessions_before"),
        sessions_added.alias("sessions_added"),
        ratio_or_zero(100 * sessions_added, sessions_before).alias(
            "session_uplift_pct"
        ),
    )


def build_scorecard(
    outcomes: DataFrame,
    base: DataFrame,
    keys: Keys = NETWORK_KEYS,
    settings: Settings = DEFAULTS,
    parameters: Mapping[str, float] | None = None,
    on: str = "time_step",
) -> DataFrame:
    """Return forecast accuracy and all business KPIs in one row per series.

    The congestion KPIs cover the whole week, repriced with ``parameters`` if provided and with the
    run's final parameters otherwise. All other metrics cover only the steps that were priced.
    """
    joined_df = join_with_base(outcomes, base, keys, on)
    accuracy_aggs = accuracy_aggregates("u_actual", "u_pred")
    response_aggs = _response_aggregates(joined_df, settings)
    metrics_df = joined_df.groupBy(*keys).agg(
        *alias_columns(
            accuracy_aggs | _revenue_aggregates(joined_df, settings) | response_aggs
        )
    )
    congestion_df = compute_congestion_kpis(
        reprice(base, get_final_parameters(outcomes, keys, parameters), keys, settings),
        keys,
        settings,
    )
    return _join_series_values(
        metrics_df.filter("n_samples > 0"), congestion_df, keys
    ).select(
        *keys,
        *accuracy_aggs,
        "revenue_gain_pct",
        "new_revenue",
        "old_revenue",
        "utilization_before",
        "utilization_after",
        "utilization_change_pct",
        *(column for column in congestion_df.columns if column not in keys),
        "customer_response_rate",
        "sessions_shifted_total",
        "pricing_efficiency_baseline",
        "pricing_efficiency_dynamic",
        "pricing_efficiency_improvement_pct",
    )


def run_aggregates(outcomes: DataFrame) -> dict[str, Column]:
    """Return aggregates for a run's step count, mean gain and reward, final parameters and convergence flag."""
    return {
        "steps_run": count("*"),
        "mean_gain_pct": avg("revenue_gain_pct"),
        "mean_reward": avg("reward"),
        **_final_parameter_aggregates(outcomes),
        "converged": max_by("converged", "step"),
    }


def run_summary(outcomes: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Compute :func:`run_aggregates` per series. For an advised run, also report how often advice was usable."""
    aggregates = run_aggregates(outcomes)
    if "fallback_used" in outcomes.columns:
        fallback_used = col("fallback_used")
        update_advised = col("update_advised")
        aggregates |= {
            "pricing_advised": count_if(~fallback_used),
            "pricing_fallbacks": count_if(fallback_used),
            "pricing_advised_pct": ratio_or_zero(
                100 * count_if(~fallback_used), count(fallback_used)
            ),
            "updates_advised": count_if(update_advised),
            "update_fallbacks": count_if(~update_advised),
            "updates_advised_pct": ratio_or_zero(
                100 * count_if(update_advised), count(update_advised)
            ),
        }
    return outcomes.groupBy(*keys).agg(*alias_columns(aggregates))


def compute_tuning_benefit(
    outcomes: DataFrame,
    fixed_outcomes: DataFrame,
    keys: Keys = NETWORK_KEYS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare a tuned run with ``fixed_outcomes``, the same steps scored with the starting parameters.

    Tuning changes both the prices and the elasticity used to score them. ``price_gain_pct`` isolates the effect
    of the prices by using the starting elasticity. ``tuning_gain_pct`` also includes the change in elasticity.
    """
    renames = {
        name: f"fixed_{name}" for name in ("p_new", "revenue_new", "reward", "epsilon")
    }
    joined_df = outcomes.join(
        fixed_outcomes.select(*keys, "step", *renames).withColumnsRenamed(renames),
        [*keys, "step"],
    )
    demand_shift = formulas.demand_shift(
        col("regime"), col("p_new"), col("fixed_epsilon"), settings
    )
    fixed_elasticity_revenue = F.sum(
        formulas.compute_revenue(
            col("p_new"), col("demand_volume"), settings, demand_shift
        )
    )
    return joined_df.groupBy(*keys).agg(
        count("*").alias("steps_run"),
        F.sum("fixed_revenue_new").alias("fixed_revenue"),
        F.sum("revenue_new").alias("tuned_revenue"),
        formulas.gain_pct(fixed_elasticity_revenue, F.sum("fixed_revenue_new")).alias(
            "price_gain_pct"
        ),
        formulas.gain_pct(F.sum("revenue_new"), F.sum("fixed_revenue_new")).alias(
            "tuning_gain_pct"
        ),
        avg(col("reward") - col("fixed_reward")).alias("mean_reward_change"),
        F.max(F.abs(col("p_new") - col("fixed_p_new"))).alias("max_price_change"),
    )


def classify_regimes(
    df: DataFrame, utilization: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add a ``regime`` derived from the ``utilization`` column. Null utilization is classified as neutral."""
    regime = formulas.select_regime(col(utilization), settings)
    return df.withColumn("regime", coalesce(regime, lit(formulas.NEUTRAL)))


def compute_regime_distribution(
    populations: Mapping[str, DataFrame], keys: Keys = NETWORK_KEYS
) -> DataFrame:
    """Compute the count and share of each ``regime`` in each named DataFrame, including regimes with no rows."""
    labelled_dfs = (
        df.select(*keys, lit(name).alias("population"), "regime")
        for name, df in populations.items()
    )
    regime_counts = (
        count_if(col("regime") == regime).alias(regime) for regime in formulas.REGIMES
    )
    return (
        reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy(*keys, "population")
        .agg(count("*").alias("all_slots"), *regime_counts)
        .unpivot(
            [*keys, "population", "all_slots"],
            list(formulas.REGIMES),
            "regime",
            "slots",
        )
        .withColumn("share_pct", 100 * col("slots") / col("all_slots"))
        .drop("all_slots")
    )


def build_trajectory(
    outcomes: DataFrame, keys: Keys = NETWORK_KEYS, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return per-step data for the price, parameter, gain and utilization charts, plus cumulative revenue per kWh.

    Parameters missing from the outcomes are returned as null.
    """
    parameter_cols = (
        name if name in outcomes.columns else lit(None).cast("double").alias(name)
        for name in PARAMETERS
    )
    running_window = cumulative_window(keys, "step")
    cumulative_revenue = F.sum("revenue_new").over(running_window)
    cumulative_baseline = F.sum("revenue_baseline").over(running_window)
    return outcomes.select(
        *keys,
        "step",
        "regime",
        "p_new",
        *parameter_cols,
        "revenue_gain_pct",
        (col("revenue_gain_pct") >= 0).alias("is_gain"),
        (100 * col("u_pred")).alias("u_pred_pct"),
        try_divide(
            settings.baseline_tariff * cumulative_revenue, cumulative_baseline
        ).alias("efficiency_to_date"),
    )


def build_run_status(
    base: DataFrame, parameters: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return the status of each network in the base table: priced, with its key metrics, or why it was skipped."""
    counts_df = base.groupBy(*NETWORK_KEYS).agg(
        count("*").alias("base_rows"), F.sum("sessions_count").alias("total_sessions")
    )
    status = (
        when(~col("accepted"), "bad_parameters")
        .when(isnull("n_samples"), "too_small")
        .otherwise("priced")
    )
    return (
        counts_df.join(parameters, list(NETWORK_KEYS), "left")
        .join(scores, list(NETWORK_KEYS), "left")
        .select(
            *counts_df.columns,
            status.alias("status"),
            zero_if_null("n_samples").alias("steps_run"),
            "off_peak_before",
            "rmse",
            "revenue_gain_pct",
            "pricing_efficiency_dynamic",
        )
    )
