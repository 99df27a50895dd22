"""Run the tuning loop (price, score, update parameters) for many series in parallel.

Each step's gain determines the next step's parameters, a recurrence that window functions cannot express.
A series' steps are therefore collected into an array and folded by a Spark expression built from the same
formulas as fixed pricing. The fold yields only the parameter trajectory; scoring and convergence checks
use regular column and window expressions on top of it. A series has one step per slot (168 at most) or per
calendar hour. Long histories are folded in chunks of bounded length, with all series in parallel,
and each chunk starts from the previous chunk's final state. Spark interprets a fold one step at a
time, so large inputs can use the vectorized fold in :mod:`~chargetide.functions.lockstep` instead.
"""

import math
from collections.abc import Callable
from dataclasses import asdict
from functools import partial, reduce
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count_if,
    element_at,
    floor,
    inline,
    min_by,
    size,
    sort_array,
    struct,
)

from chargetide.columns import NETWORK_KEYS, Keys
from chargetide.frames import alias_columns
from chargetide.functions import lockstep, monitor
from chargetide.functions import tariff as formulas
from chargetide.functions.arrays import let, scan
from chargetide.functions.numeric import zero_if_null
from chargetide.operators.convergence import stop_at_convergence
from chargetide.operators.pricing import score_steps
from chargetide.settings import DEFAULTS, PARAMETERS, Settings
from chargetide.sources.storage import Folder, materialize

# State carried from one step to the next.
STATE_COLUMNS = (*PARAMETERS, "memory")

_STEPS_PER_STRETCH = 1_024

# Below this many steps, Python worker startup costs more than the lockstep fold saves.
MIN_LOCKSTEP_STEPS_CONF = "spark.chargetide.minLockstepSteps"
_DEFAULT_LOCKSTEP_STEPS = 100_000

# Maps a series' items and initial state to the array of all its states.
Fold = Callable[[Column, Column], Column]


def should_use_lockstep(spark: SparkSession, steps: int) -> bool:
    """Return whether the total step count across all series is large enough for the lockstep fold to be faster."""
    return steps >= int(
        spark.conf.get(MIN_LOCKSTEP_STEPS_CONF, str(_DEFAULT_LOCKSTEP_STEPS))
    )


def tune(
    steps: DataFrame,
    keys: Keys = NETWORK_KEYS,
    settings: Settings = DEFAULTS,
    longest: int = 0,
    in_lockstep: bool = False,
) -> DataFrame:
    """Run the tuning loop for each series until it converges or reaches its last step.

    Returns each step with its score, the parameters used to price it and a ``converged`` flag.
    See :func:`run_tuning_loop` for the input.
    """
    return stop_at_convergence(
        run_tuning_loop(steps, keys, settings, longest, in_lockstep),
        keys,
        settings,
        longest,
    )


def tune_with_step_counts(
    steps: DataFrame, step_counts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run :func:`tune` per network, choosing the plan from each network's ``count`` in ``step_counts``."""
    longest, total_steps = step_counts.agg(
        zero_if_null(F.max("count")), zero_if_null(F.sum("count"))
    ).first()
    # A network's steps are the slots of a week, so they need no chunking.
    length_bound = longest if longest <= _STEPS_PER_STRETCH else 0
    return tune(
        steps,
        NETWORK_KEYS,
        settings,
        length_bound,
        should_use_lockstep(steps.sparkSession, total_steps),
    )


def limit_steps(steps: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep each series' first ``max_steps`` steps, or all steps if no limit is configured."""
    return (
        steps
        if settings.max_steps is None
        else steps.filter(col("step") < settings.max_steps)
    )


def run_tuning_loop(
    steps: DataFrame,
    keys: Keys = NETWORK_KEYS,
    settings: Settings = DEFAULTS,
    longest: int = 0,
    in_lockstep: bool = False,
) -> DataFrame:
    """Price and score all steps in order, updating the parameters after each.

    ``steps`` is the output of :func:`~chargetide.operators.pricing.as_steps`; each series' first row
    supplies the initial parameters. Three more columns are optional: ``regime`` overrides the
    thresholds, ``advice`` overrides the monitoring rule's deltas, and ``memory`` on the first
    row resumes an earlier run from that row's output.

    For series longer than a week of slots, ``longest`` is an upper bound on the steps per series.
    ``in_lockstep`` is faster for large step counts but adds a shuffle.
    """
    steps = limit_steps(steps, settings)
    defaults = {
        "regime": formulas.select_regime(col("u_pred"), settings),
        "memory": monitor.initial_state(),
    }
    steps = steps.withColumns(
        {name: value for name, value in defaults.items() if name not in steps.columns}
    )

    def advance_state(state: Column, step: Column) -> Column:
        def update_parameters(monitor_state: Column) -> Column:
            return struct(
                *monitor.apply_parameter_deltas(
                    state, monitor_state, step["step"], settings
                ),
                monitor_state.alias("memory"),
            )

        override_deltas = step["advice"] if "advice" in steps.columns else None
        return let(
            monitor.update_state(
                state["memory"],
                step,
                _revenue_gain(state, step, settings),
                override_deltas,
            ),
            update_parameters,
        )

    new_price = formulas.compute_price(
        col("regime"), col("u_pred"), col("alpha"), col("beta"), settings
    )
    fold = (
        _make_lockstep_fold(steps.columns, settings)
        if in_lockstep
        else partial(scan, advance=advance_state)
    )
    trajectory = _scan_steps(steps, keys, STATE_COLUMNS, fold, longest).select(
        *keys, "item.*", "before.*"
    )
    return score_steps(trajectory.withColumn("p_new", new_price), settings)


def _revenue_gain(parameters: Column, step: Column, settings: Settings) -> Column:
    regime = step["regime"]
    volume = step["demand_volume"]

    def compute_gain(new_price: Column) -> Column:
        shift = formulas.demand_shift(
            regime, new_price, parameters["epsilon"], settings
        )
        flat_revenue = formulas.compute_revenue(
            settings.baseline_tariff, volume, settings
        )
        return formulas.gain_pct(
            formulas.compute_revenue(new_price, volume, settings, shift), flat_revenue
        )

    return let(
        formulas.compute_price(
            regime, step["u_pred"], parameters["alpha"], parameters["beta"], settings
        ),
        compute_gain,
    )


def _make_lockstep_fold(columns: Keys, settings: Settings) -> Fold:
    state_schema = f"struct<{','.join(f'{name}:double' for name in PARAMETERS)},memory:{monitor.STATE_TYPE}>"
    compute_states = partial(
        lockstep.states, settings=SimpleNamespace(**asdict(settings))
    )
    fold_udf = arrow_udf(
        lambda items, initial_state: compute_states(items, initial_state),
        f"array<{state_schema}>",
    )
    input_fields = [name for name in lockstep.STEP_FIELDS if name in columns]
    return lambda items, initial_state: fold_udf(
        arrays_zip(*(items[name].alias(name) for name in input_fields)),
        initial_state.cast(state_schema),
    )


def _scan_steps(
    steps: DataFrame, keys: Keys, state_columns: Keys, fold: Fold, longest: int = 0
) -> DataFrame:
    """Fold each series in step order, returning one row per step with the state ``before`` and ``after`` its ``item``."""
    item_columns = [
        column
        for column in steps.columns
        if column not in (*keys, *state_columns, "step")
    ]
    items = sort_array(collect_list(struct("step", *item_columns))).alias("item")
    initial_state = min_by(struct(*state_columns), "step").alias("start")
    length = size("item")
    states = fold(col("item"), col("start"))

    if longest <= _STEPS_PER_STRETCH:
        folded_chunks = [
            steps.groupBy(*keys)
            .agg(items, initial_state)
            .filter(length > 0)
            .withColumn("states", states)
        ]
    else:
        chunked_steps = steps.groupBy(
            *keys, floor(col("step") / _STEPS_PER_STRETCH).alias("stretch")
        ).agg(items, initial_state)
        chunks = Folder(steps.sparkSession).write_parquet(
            chunked_steps, "stretches", ["stretch"]
        )
        folded_chunks = []
        for chunk_index in range(math.ceil(longest / _STEPS_PER_STRETCH)):
            chunk = chunks.filter(col("stretch") == chunk_index)
            if folded_chunks:
                previous_states = folded_chunks[-1].select(
                    *keys, element_at("states", -1).alias("start")
                )
                chunk = chunk.drop("start").join(previous_states, list(keys))
            folded_chunks.append(
                materialize(chunk.select(*keys, "item", states.alias("states")))
            )

    before = F.slice("states", 1, length).alias("before")
    after = F.slice("states", 2, length).alias("after")
    return reduce(DataFrame.unionByName, folded_chunks).select(
        *keys, inline(arrays_zip("item", before, after))
    )


def flag_trend_signals(scored_steps: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Flag streaks of losses, gains and overload over each scored step and the two preceding steps."""
    trend_window = (
        Window.partitionBy(*keys)
        .orderBy("step")
        .rowsBetween(1 - monitor.TREND_STEPS, 0)
    )
    conditions = monitor.evaluate_conditions(
        col("regime"), col("revenue_gain_pct"), col("u_actual")
    )
    condition_counts = struct(
        *(
            count_if(condition).over(trend_window).alias(name)
            for name, condition in conditions.items()
        )
    )
    return scored_steps.withColumn("runs", condition_counts).select(
        *keys, "step", *alias_columns(monitor.detect_trends(col("runs"), col("step")))
    )


def propose_adjustments(
    scored_steps: DataFrame, keys: Keys = NETWORK_KEYS, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the parameter deltas the monitoring rule proposes after each scored step, without applying them."""

    def advance_state(state: Column, step: Column) -> Column:
        return struct(
            monitor.update_state(state["memory"], step, step["revenue_gain_pct"]).alias(
                "memory"
            )
        )

    step_log = scored_steps.select(
        *keys,
        "step",
        "regime",
        "u_actual",
        "revenue_gain_pct",
        monitor.initial_state().alias("memory"),
    )
    return _scan_steps(
        step_log, keys, ["memory"], partial(scan, advance=advance_state)
    ).select(
        *keys,
        "item.step",
        *(f"after.memory.delta_{name}" for name in PARAMETERS),
        monitor.learning_rate(col("item.step"), settings).alias("learning_rate"),
    )
