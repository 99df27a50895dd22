"""Monitoring rule that adjusts the tariff parameters based on the last three pricing steps.

The monitor state is a flat struct: a streak counter (consecutive steps) for each of six conditions,
the step of the last elasticity cut (``last_cut``), and the three most recently proposed deltas.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct, when

from chargetide.functions.arrays import let
from chargetide.functions.numeric import clamp
from chargetide.functions.tariff import DISCOUNT, NEUTRAL, OVERLOADED_THRESHOLD, SURGE
from chargetide.settings import PARAMETER_RANGES, PARAMETERS, Settings

TREND_STEPS = 3

# Revenue gain thresholds in percent: a step is strong above STRONG_GAIN and modest below MODEST_GAIN.
STRONG_GAIN = 2.0
MODEST_GAIN = 5.0

# Parameter deltas proposed by the rule, and the minimum number of steps between elasticity cuts.
ELASTICITY_CUT = -0.02
ELASTICITY_RISE = 0.01
SLOPE_RISE = 0.05
CUT_INTERVAL = 5

_CONDITIONS = ("loss", "strong", "modest", "overloaded", "no_surge", "no_discount")
_DELTAS = tuple(f"delta_{name}" for name in PARAMETERS)
_STATE_FIELDS = [
    *(f"{name}:int" for name in _CONDITIONS),
    "last_cut:bigint",
    *(f"{name}:double" for name in _DELTAS),
]

STATE_TYPE = f"struct<{','.join(_STATE_FIELDS)}>"


def initial_state() -> Column:
    """Return the monitor state before the first pricing step."""
    return expr(
        f"cast(struct(0, 0, 0, 0, 0, 0, {-CUT_INTERVAL}, 0, 0, 0) as {STATE_TYPE})"
    )


def evaluate_conditions(
    regime: Column, gain: Column, utilization: Column
) -> dict[str, Column]:
    """Evaluate the monitored conditions for one pricing step."""
    return {
        "loss": gain < 0,
        "strong": gain > STRONG_GAIN,
        "modest": gain < MODEST_GAIN,
        "overloaded": utilization > OVERLOADED_THRESHOLD,
        "no_surge": regime != SURGE,
        "no_discount": regime != DISCOUNT,
    }


def detect_trends(streaks: Column, step: Column) -> dict[str, Column]:
    """Derive six trend flags from a struct of streak counters. All are false before the third step."""
    sustained = {name: streaks[name] >= TREND_STEPS for name in _CONDITIONS}
    update_due = is_update_due(step)
    return {
        "all_losses": sustained["loss"],
        "all_strong": sustained["strong"],
        "all_modest": sustained["modest"],
        "all_overloaded": sustained["overloaded"],
        "any_surge": update_due & ~sustained["no_surge"],
        "any_discount": update_due & ~sustained["no_discount"],
    }


def update_state(
    state: Column, step: Column, gain: Column, advice: Column | None = None
) -> Column:
    """Return the next state, given a ``step`` (a struct of ``step``, ``regime`` and ``u_actual``) and its gain.

    Non-null ``advice``, a struct of three deltas, overrides the rule's deltas, except that it cannot
    raise the elasticity after three consecutive losses or lower the surge slope under sustained overload.
    """
    step_number = step["step"]
    regime = step["regime"]
    last_cut = state["last_cut"]

    def update_streaks(step_gain: Column) -> Column:
        conditions = evaluate_conditions(regime, step_gain, step["u_actual"])
        return struct(
            *(
                when(conditions[name], state[name] + 1).otherwise(0).alias(name)
                for name in _CONDITIONS
            )
        )

    def compute_next_state(streaks: Column) -> Column:
        streak_fields = [streaks[name].alias(name) for name in _CONDITIONS]

        def build_state(cut_step: Column, *deltas: Column) -> Column:
            delta_fields = (delta.alias(name) for name, delta in zip(_DELTAS, deltas))
            return struct(*streak_fields, cut_step.alias("last_cut"), *delta_fields)

        trends = detect_trends(streaks, step_number)
        is_neutral = regime == NEUTRAL
        should_cut = (
            is_neutral & trends["all_losses"] & (step_number - last_cut >= CUT_INTERVAL)
        )
        rule_state = build_state(
            when(should_cut, step_number).otherwise(last_cut),
            when(should_cut, ELASTICITY_CUT)
            .when(is_neutral & trends["all_strong"], ELASTICITY_RISE)
            .otherwise(0.0),
            when(trends["any_surge"] & trends["all_modest"], SLOPE_RISE).otherwise(0.0),
            when(trends["any_discount"] & trends["all_losses"], SLOPE_RISE).otherwise(
                0.0
            ),
        )
        if advice is None:
            return rule_state
        is_overloaded = (regime == SURGE) & trends["all_overloaded"]
        advised_state = build_state(
            last_cut,
            when(trends["all_losses"] & (advice["epsilon"] > 0), 0.0).otherwise(
                advice["epsilon"]
            ),
            when(is_overloaded & (advice["alpha"] < 0), 0.0).otherwise(advice["alpha"]),
            advice["beta"],
        )
        return when(
            advice.isNotNull() & is_update_due(step_number), advised_state
        ).otherwise(rule_state)

    return let(let(gain, update_streaks), compute_next_state)


def is_update_due(step: Column) -> Column:
    """Return whether enough steps have been priced to update the parameters after this step."""
    return step >= TREND_STEPS - 1


def learning_rate(step: Column, settings: Settings) -> Column:
    """Return the decayed learning rate: the fraction of a proposed delta applied after a step."""
    return settings.learning_rate / (1 + settings.learning_decay * step)


def apply_parameter_deltas(
    parameters: Column, state: Column, step: Column, settings: Settings
) -> list[Column]:
    """Apply the deltas in ``state`` to the three parameters, clamping each to its allowed range."""
    rate = learning_rate(step, settings)
    return [
        clamp(parameters[name] + rate * state[f"delta_{name}"], low, high).alias(name)
        for name, (low, high) in PARAMETER_RANGES.items()
    ]
