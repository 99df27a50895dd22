"""Price calculation and scoring with fixed parameters. Each row is priced independently."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat,
    get,
    greatest,
    isnotnull,
    lit,
    percentile,
    size,
    struct,
    try_divide,
    when,
)

from chargetide.columns import NETWORK_KEYS, SLOT_KEYS, Keys
from chargetide.frames import get_latest_by_key, position
from chargetide.functions import tariff as formulas
from chargetide.functions.checks import all_of, failed_checks
from chargetide.functions.numeric import clamp, clip, finite_or_null
from chargetide.functions.tariff import Tariff
from chargetide.operators.base import MEASURED_QUEUE
from chargetide.settings import DEFAULTS, PARAMETER_RANGES, PARAMETERS, Settings

# Utilization quantiles used to calibrate each series' discount and surge thresholds.
THRESHOLD_QUANTILES = {"discount_threshold": 0.25, "surge_threshold": 0.75}

STEP_COLUMNS = (
    "step",
    "time_step",
    *SLOT_KEYS,
    "is_peak_hour",
    "u_pred",
    "u_actual",
    "q_pred",
    "q_actual",
    "baseline_queue",
    "demand_volume",
)


def parameter_checks() -> dict[str, Column]:
    """Return a range check for each tuned parameter's column. NaN fails the check."""
    return {
        name: col(name).between(low, high)
        for name, (low, high) in PARAMETER_RANGES.items()
    }


def _coalesce_with_defaults(settings: Settings) -> dict[str, Column]:
    return {name: coalesce(name, lit(getattr(settings, name))) for name in PARAMETERS}


def resolve_starting_parameters(
    networks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each network's validated starting parameters, filling nulls with defaults.

    A network with a value out of range is not ``accepted``; its parameters are null, and
    ``problems`` lists the invalid ones.
    """
    is_accepted = size("problems") == 0
    parameter_cols = (when(is_accepted, col(name)).alias(name) for name in PARAMETERS)
    validated_df = networks.withColumns(_coalesce_with_defaults(settings)).withColumn(
        "problems", failed_checks(parameter_checks())
    )
    return validated_df.select(
        *NETWORK_KEYS, *parameter_cols, is_accepted.alias("accepted"), "problems"
    )


def get_rejected_rows(validated_df: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Return the rows that were not ``accepted``, with their ``problems`` concatenated into a ``reason``."""
    reason = concat(lit("invalid "), array_join("problems", ", "))
    return validated_df.filter(~col("accepted")).select(*keys, reason.alias("reason"))


def with_parameters(
    rows: DataFrame, networks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each row to its network's starting parameters, dropping rows whose network has invalid parameters."""
    joined_df = rows.join(
        networks.select(*NETWORK_KEYS, *PARAMETERS), list(NETWORK_KEYS), "left"
    )
    return joined_df.withColumns(_coalesce_with_defaults(settings)).filter(
        all_of(parameter_checks().values())
    )


def with_default_parameters(
    rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the starting parameters from ``settings`` as constant columns."""
    return rows.withColumns(
        {name: lit(float(getattr(settings, name))) for name in PARAMETERS}
    )


def is_valid_outlook() -> Column:
    """Return a predicate that checks an outlook for a valid slot and a finite utilization."""
    is_valid_slot = col("hour_of_day").between(0, 23) & col("day_of_week").between(0, 6)
    return is_valid_slot & finite_or_null(col("expected_utilization")).isNotNull()


def get_latest_outlooks(outlooks: DataFrame, extra_keys: Keys = ()) -> DataFrame:
    """Return the latest valid outlook per network, slot and ``extra_keys``, with ``u_pred`` clamped to [0, 1].

    Supports streaming DataFrames.
    """
    keys = (*NETWORK_KEYS, *SLOT_KEYS, *extra_keys)
    u_pred = clamp(col("expected_utilization"), 0.0, 1.0)
    latest_df = get_latest_by_key(
        outlooks.filter(is_valid_outlook()), keys, ("issued_at", "outlook_id")
    )
    return latest_df.select(*keys, "outlook_id", "issued_at", u_pred.alias("u_pred"))


def with_price(
    rows: DataFrame, utilization: str, tariff: Tariff = DEFAULTS
) -> DataFrame:
    """Add ``regime`` and ``p_new`` for a utilization column, using each row's ``alpha`` and ``beta``."""
    utilization_col = col(utilization)
    new_price = formulas.compute_price(
        col("regime"), utilization_col, col("alpha"), col("beta"), tariff
    )
    return rows.withColumn(
        "regime", formulas.select_regime(utilization_col, tariff)
    ).withColumn("p_new", new_price)


def decide_prices(predictions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the regime, price, regime intensities and audit rationale to rows with ``u_pred`` and parameters."""
    regime = col("regime")
    predicted = col("u_pred")
    return (
        with_price(predictions, "u_pred", settings)
        .withColumns(formulas.regime_intensities(regime, predicted, settings))
        .withColumn("rationale", formulas.format_rationale(regime, predicted, settings))
    )


def demand_volume(slots: DataFrame, settings: Settings = DEFAULTS) -> Column:
    """Return the session count used to compute a slot's revenue.

    Uses ``total_volume`` if positive. Otherwise estimates the count from ``total_kwh``, with a minimum of 1.
    """
    volume = lit(1.0)
    if "total_kwh" in slots.columns:
        volume = greatest(col("total_kwh") / settings.kwh_per_session, volume)
    if "total_volume" in slots.columns:
        volume = when(col("total_volume") > 0, col("total_volume")).otherwise(volume)
    return volume


def predicted_queue(slots: DataFrame) -> Column:
    """Return the base table's overflow queue column if present, or else the queue length derived from ``u_pred``."""
    has_queue_proxy = "queue_length_proxy" in slots.columns
    return (
        col("queue_length_proxy")
        if has_queue_proxy
        else formulas.queue_length(col("u_pred"))
    )


def as_steps(
    slots: DataFrame,
    keys: Keys = NETWORK_KEYS,
    settings: Settings = DEFAULTS,
    order_by: Keys = ("time_step",),
    utilization: str = "mean_utilization",
) -> DataFrame:
    """Number each series' predicted slots as pricing steps, and add the columns needed for scoring.

    Slots without an actual utilization cannot be scored and are dropped. ``baseline_queue`` is
    the mean queue over all of a series' steps.
    """
    u_actual = col(utilization)
    q_pred = predicted_queue(slots)
    queue = q_actual = formulas.queue_length(u_actual)
    if MEASURED_QUEUE in slots.columns:
        queue = col(MEASURED_QUEUE)
        q_actual = when(queue > 0, queue).otherwise(q_pred)
    series_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return slots.filter(u_actual.isNotNull() & isnotnull("u_pred")).withColumns(
        {
            "step": position(keys, *order_by),
            "u_actual": u_actual,
            "q_pred": q_pred,
            "q_actual": q_actual,
            "baseline_queue": avg(queue).over(series_window),
            "demand_volume": demand_volume(slots, settings),
        }
    )


def with_revenue(
    priced: DataFrame, settings: Settings = DEFAULTS, tariff: Tariff | None = None
) -> DataFrame:
    """Add the demand shift and the revenue from ``demand_volume``, at both the flat tariff and ``p_new``."""
    tariff = settings if tariff is None else tariff
    new_price = col("p_new")
    volume = col("demand_volume")
    return (
        priced.withColumn(
            "demand_shift",
            formulas.demand_shift(col("regime"), new_price, col("epsilon"), tariff),
        )
        .withColumns(
            {
                "revenue_baseline": formulas.compute_revenue(
                    tariff.baseline_tariff, volume, settings
                ),
                "revenue_new": formulas.compute_revenue(
                    new_price, volume, settings, col("demand_shift")
                ),
            }
        )
        .withColumn(
            "revenue_gain_pct",
            formulas.gain_pct(col("revenue_new"), col("revenue_baseline")),
        )
    )


def score_steps(priced_steps: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Score priced steps against their actual load, adding revenue, resulting utilization and reward.

    The reward is a weighted sum of three components, which are also returned unweighted:
    ``revenue_gain_pct``, ``utilization_component`` and ``congestion_component``.
    """
    u_actual = col("u_actual")
    new_utilization = clip(
        u_actual + formulas.UTILIZATION_PASS_THROUGH * col("demand_shift"), 0.0, 1.0
    )
    utilization_component = 100 * (new_utilization - u_actual)
    congestion_component = formulas.congestion_pct(
        col("q_actual"), col("baseline_queue")
    )
    reward = (
        settings.revenue_weight * col("revenue_gain_pct")
        + settings.utilization_weight * utilization_component
        - settings.congestion_weight * congestion_component
    )
    return with_revenue(priced_steps, settings).withColumns(
        {
            "utilization_new": new_utilization,
            "utilization_component": utilization_component,
            "congestion_component": congestion_component,
            "reward": reward,
            "pricing_efficiency": try_divide(
                "revenue_new", settings.kwh_per_session * col("demand_volume")
            ),
        }
    )


def build_tariff_card(slots: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Price each slot from its ``mean_utilization`` and parameters, and add the revenue columns."""
    slots_with_volume = slots.withColumn(
        "demand_volume", demand_volume(slots, settings)
    )
    return with_revenue(
        with_price(slots_with_volume, "mean_utilization", settings), settings
    ).drop(*PARAMETERS, "demand_volume")


def calibrate_tariffs(
    base: DataFrame, keys: Keys = NETWORK_KEYS, settings: Settings = DEFAULTS
) -> DataFrame:
    """Price each series' week using its utilization quartiles, rounded to whole percent, as thresholds.

    A series whose quartiles do not define three distinct regimes falls back to the default thresholds.
    """
    probabilities = list(THRESHOLD_QUANTILES.values())
    quartiles = percentile("mean_utilization", probabilities).over(
        Window.partitionBy(*keys)
    )
    series_thresholds = {
        name: F.round(F.round(get("quartiles", index), 9), 2)
        for index, name in enumerate(THRESHOLD_QUANTILES)
    }
    is_calibrated = (series_thresholds["discount_threshold"] > 0) & (
        series_thresholds["discount_threshold"] < series_thresholds["surge_threshold"]
    )
    thresholds = {
        name: when(is_calibrated, value).otherwise(getattr(settings, name))
        for name, value in series_thresholds.items()
    }
    constant_fields = (
        lit(getattr(settings, name)).alias(name)
        for name in formulas.TARIFF_FIELDS
        if name not in thresholds
    )
    return (
        base.filter(isnotnull("mean_utilization"))
        .withColumn("quartiles", quartiles)
        .withColumns({**thresholds, "calibrated": is_calibrated})
        .transform(with_default_parameters, settings)
        .transform(
            with_price, "mean_utilization", struct(*constant_fields, *thresholds)
        )
        .select(
            *keys,
            *SLOT_KEYS,
            "mean_utilization",
            *thresholds,
            "calibrated",
            "regime",
            "p_new"
        )
    )
