"""Find the surge and discount slopes that maximize each series' reward, exactly rather than by grid search.

Surge steps depend only on ``alpha`` and discount steps only on ``beta``, so each slope is optimized independently.
A step's reward is piecewise quadratic in its slope, with *breakpoints* where the price, the demand shift or the
utilization reaches a bound. A sweep over the breakpoints with a running sum of the coefficients gives the total
reward on every segment, and the largest of the per-segment maxima is the global maximum.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from chargetide.columns import NETWORK_KEYS, Keys
from chargetide.frames import alias_columns, cumulative_window
from chargetide.functions import tariff as formulas
from chargetide.functions.numeric import clamp
from chargetide.operators.pricing import score_steps, with_price
from chargetide.settings import DEFAULTS, PARAMETER_RANGES, Settings

SLOPE_BY_REGIME = {formulas.SURGE: "alpha", formulas.DISCOUNT: "beta"}

# Breakpoints and slopes are rounded to this many decimals, so that no segment is too short to fit a quadratic.
_DECIMALS = 6
_COEFFICIENTS = ("constant", "linear", "square")


def find_optimal_slopes(
    steps: DataFrame, keys: Keys = NETWORK_KEYS, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each series' initial and optimal in-range slopes, with the mean reward and revenue for both.

    ``steps`` are materialized pricing steps with their initial parameters. A slope used by no step is unchanged,
    and both are unchanged unless the reward improves. Ties go to the slope closest to the initial value.
    """
    candidates = _find_candidate_maxima(
        _build_quadratic_segments(steps, settings), keys
    )
    sort_key = struct(
        F.round("reward", _DECIMALS), -F.abs(col("slope") - col("start")), "slope"
    )
    best_slopes = candidates.groupBy(*keys).agg(
        *(
            F.max(when(col("regime") == regime, sort_key))["slope"].alias(regime)
            for regime in SLOPE_BY_REGIME
        )
    )
    is_best = col("is_best")
    scenario_slopes = {
        name: coalesce(when(is_best, col(regime)), name)
        for regime, name in SLOPE_BY_REGIME.items()
    }
    steps_with_best = steps.join(best_slopes, list(keys) or None, "left")
    scenarios = steps_with_best.withColumn(
        "is_best", explode(lit([False, True]))
    ).withColumns(scenario_slopes)
    scenario_aggs = {name: F.max(name) for name in SLOPE_BY_REGIME.values()}
    scenario_aggs |= {"reward": avg("reward"), "revenue": F.sum("revenue_new")}
    shared_aggs = {
        "steps_used": count("*"),
        "epsilon": F.max("epsilon"),
        "revenue_baseline": F.sum("revenue_baseline"),
    }
    scored = (
        score_steps(with_price(scenarios, "u_pred", settings), settings)
        .groupBy(*keys, is_best)
        .agg(*alias_columns(shared_aggs | scenario_aggs))
    )

    outcome = struct(*scenario_aggs)
    comparison = scored.groupBy(*keys, "steps_used", "epsilon").agg(
        F.max("revenue_baseline").alias("revenue_baseline"),
        min_by(outcome, is_best).alias("start"),
        max_by(outcome, struct(F.round("reward", 9), ~is_best)).alias("best"),
    )
    start_columns, best_columns = (
        [col(scenario)[name].alias(f"{name}_{scenario}") for name in scenario_aggs]
        for scenario in ("start", "best")
    )
    revenue_columns = "revenue_baseline", start_columns.pop(), best_columns.pop()
    return comparison.select(
        *keys, "steps_used", "epsilon", *start_columns, *best_columns, *revenue_columns
    )


def _select_by_regime(values: dict[str, Column | float]) -> Column:
    return when(col("regime") == formulas.SURGE, values["alpha"]).otherwise(
        values["beta"]
    )


def _slope_breakpoints(settings: Settings) -> Column:
    """Return a sorted array of the slope range's endpoints and the interior slopes at which a step reaches a bound."""
    flat_tariff = settings.baseline_tariff
    predicted = col("u_pred")
    actual = col("u_actual")
    markup_rates = {
        "alpha": predicted - settings.surge_threshold,
        "beta": (predicted - settings.discount_threshold) / flat_tariff,
    }
    shifts = [lit(-formulas.MAX_SURGE_LOSS), lit(formulas.MAX_DISCOUNT_GAIN)]
    shifts += [(bound - actual) / formulas.UTILIZATION_PASS_THROUGH for bound in (0, 1)]
    markups = [-shift / col("epsilon") for shift in shifts]
    markups += [
        lit(bound / flat_tariff - 1)
        for bound in (settings.price_floor, settings.price_cap)
    ]
    low, high = (
        _select_by_regime(
            {name: bounds[index] for name, bounds in PARAMETER_RANGES.items()}
        )
        for index in (0, 1)
    )
    interior_slopes = transform(
        array(*markups),
        lambda markup: clamp(markup / _select_by_regime(markup_rates), low, high),
    )
    slopes = transform(
        concat(array(low, high), interior_slopes),
        lambda slope: F.round(slope, _DECIMALS),
    )
    return sort_array(array_distinct(slopes))


def _build_quadratic_segments(steps: DataFrame, settings: Settings) -> DataFrame:
    """Return three rows per step and ``low``-to-``high`` segment, whose coefficients sum to its reward quadratic.

    The rows are the Lagrange interpolation terms for the standard score at both endpoints and the midpoint.
    """
    breakpoints = col("kinks")
    low = col("low")
    high = col("high")
    endpoints = (
        F.slice(breakpoints, start, size(breakpoints) - 1).alias(name)
        for start, name in enumerate(("low", "high"), 1)
    )
    points = [low, (low + high) / 2, high]
    rotations = (
        dict(zip(("slope", "second", "third"), points[offset:] + points[:offset]))
        for offset in range(3)
    )
    samples = (
        steps.withColumn("regime", formulas.select_regime(col("u_pred"), settings))
        .filter(col("regime").isin(*SLOPE_BY_REGIME))
        .withColumns(
            {
                "kinks": _slope_breakpoints(settings),
                "start": _select_by_regime(
                    {name: col(name) for name in SLOPE_BY_REGIME.values()}
                ),
            }
        )
        .select("*", inline(arrays_zip(*endpoints)))
        .select(
            "*",
            inline(
                array(*(struct(*alias_columns(rotation)) for rotation in rotations))
            ),
        )
        .withColumns(dict.fromkeys(SLOPE_BY_REGIME.values(), col("slope")))
    )
    slope = col("slope")
    second = col("second")
    third = col("third")
    quadratic = col("reward") / ((slope - second) * (slope - third))
    coefficients = dict(
        zip(
            _COEFFICIENTS,
            (quadratic * second * third, -quadratic * (second + third), quadratic),
        )
    )
    return score_steps(with_price(samples, "u_pred", settings), settings).withColumns(
        coefficients
    )


def _find_candidate_maxima(step_segments: DataFrame, keys: Keys) -> DataFrame:
    """Return the ``slope`` and total ``reward`` at the endpoints and maximum of each segment of a series."""
    signed_endpoints = (
        struct(col(endpoint).alias("at"), lit(sign).alias("sign"))
        for endpoint, sign in (("low", 1), ("high", -1))
    )
    events = step_segments.select(
        *keys,
        "regime",
        "start",
        "step",
        "slope",
        *_COEFFICIENTS,
        inline(array(*signed_endpoints)),
    )
    partition_keys = [*keys, "regime"]
    order = ("at", "sign", "step", "slope")
    running_sums = {
        name: F.sum(col("sign") * col(name)).over(
            cumulative_window(partition_keys, *order)
        )
        for name in _COEFFICIENTS
    }
    segment_end = lead("at").over(Window.partitionBy(*partition_keys).orderBy(*order))
    segments = events.withColumns({**running_sums, "until": segment_end}).filter(
        col("until") > col("at")
    )

    (constant, linear, quadratic), slope = map(col, _COEFFICIENTS), col("slope")
    vertex = clamp(
        when(quadratic < 0, -linear / (2 * quadratic)).otherwise(0),
        col("at"),
        col("until"),
    )
    candidates = segments.withColumn(
        "slope", explode(array("at", "until", F.round(vertex, _DECIMALS)))
    )
    return candidates.select(
        *partition_keys,
        "start",
        slope,
        (constant + slope * (linear + slope * quadratic)).alias("reward"),
    )
