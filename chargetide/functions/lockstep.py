"""Vectorized NumPy implementation of the monitoring rule, advancing all series in a task one step at a time.

It mirrors ``monitor.update_state`` and ``tariff`` operation by operation, so the floating-point results are identical.
"""

import sys
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from chargetide.functions.monitor import (
    CUT_INTERVAL,
    ELASTICITY_CUT,
    ELASTICITY_RISE,
    MODEST_GAIN,
    SLOPE_RISE,
    STRONG_GAIN,
    TREND_STEPS,
)
from chargetide.functions.tariff import (
    CAPTIVE_DEMAND,
    MAX_DISCOUNT_GAIN,
    MAX_NEUTRAL_SHIFT,
    MAX_SURGE_LOSS,
    NEUTRAL_MARKUP,
    OVERLOADED_THRESHOLD,
    REGIMES,
)
from chargetide.settings import PARAMETER_RANGES

# Pickle this module and its constants by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Step fields that the rule reads. Only ``advice`` is optional.
STEP_FIELDS = ("step", "u_pred", "u_actual", "demand_volume", "regime", "advice")

# Gains are compared at nine decimal places, rounding half away from zero.
_ROUNDING_TOLERANCE = 5e-10


def states(
    items: pa.ListArray, start: pa.StructArray, settings: SimpleNamespace
) -> pa.ListArray:
    """Return each series' ``start`` state (parameters and monitor state), then the state after each of its ``items``."""
    lengths = items.value_lengths().to_numpy()
    steps = items.flatten()
    monitor_state = start.field("memory")
    step_offsets = lengths.cumsum() - lengths
    state_offsets = np.append(0, (lengths + 1).cumsum())
    inputs = {name: _field_to_numpy(steps, name) for name in ("step", "u_pred")}
    # Nulls in these fields behave like zero. They must not become NaN, which Spark orders above every number.
    inputs |= {
        name: steps.field(name).fill_null(0).to_numpy()
        for name in ("u_actual", "demand_volume")
    }
    regime = _field_to_numpy(steps, "regime")
    inputs |= {name: regime == name for name in REGIMES}
    if "advice" in steps.type.names:
        inputs["advised"] = (
            steps.field("advice").is_valid().to_numpy(zero_copy_only=False)
        )
        inputs |= {
            f"delta_{name}": _field_to_numpy(steps.field("advice"), name)
            for name in PARAMETER_RANGES
        }

    history = {name: _field_to_numpy(start, name) for name in PARAMETER_RANGES}
    history |= {
        field.name: _field_to_numpy(monitor_state, field.name)
        for field in monitor_state.type
    }
    history = {name: values.repeat(lengths + 1) for name, values in history.items()}
    with np.errstate(all="ignore"):
        for i in range(lengths.max(initial=0)):
            active_series = np.flatnonzero(lengths > i)
            state_idx, step_idx = (
                state_offsets[active_series] + i,
                step_offsets[active_series] + i,
            )
            step = SimpleNamespace(
                **{name: values[step_idx] for name, values in inputs.items()}
            )
            for name, values in _advance_state(
                {name: column[state_idx] for name, column in history.items()},
                step,
                settings,
            ).items():
                history[name][state_idx + 1] = values

    history["memory"] = pa.StructArray.from_arrays(
        [history[field.name] for field in monitor_state.type],
        fields=list(monitor_state.type),
    )
    flat_states = pa.StructArray.from_arrays(
        [history[field.name] for field in start.type], fields=list(start.type)
    )
    return pa.ListArray.from_arrays(state_offsets, flat_states)


def _field_to_numpy(structs: pa.StructArray, name: str) -> np.ndarray:
    return structs.field(name).to_numpy(zero_copy_only=False)


def _advance_state(
    state: dict, step: SimpleNamespace, settings: SimpleNamespace
) -> dict:
    gain = _compute_gain_pct(state, step, settings)
    conditions = {
        "loss": gain <= -_ROUNDING_TOLERANCE,
        "strong": gain >= STRONG_GAIN + _ROUNDING_TOLERANCE,
        "modest": gain < MODEST_GAIN - _ROUNDING_TOLERANCE,
        "overloaded": ~(step.u_actual <= OVERLOADED_THRESHOLD),
        "no_surge": step.neutral | step.discount,
        "no_discount": step.neutral | step.surge,
    }
    next_state = {
        name: np.where(is_met, state[name] + 1, 0)
        for name, is_met in conditions.items()
    }
    sustained = {name: streak >= TREND_STEPS for name, streak in next_state.items()}
    update_due = step.step >= TREND_STEPS - 1
    should_cut = (
        step.neutral
        & sustained["loss"]
        & (step.step - state["last_cut"] >= CUT_INTERVAL)
    )
    next_state |= {
        "last_cut": np.where(should_cut, step.step, state["last_cut"]),
        "delta_epsilon": np.where(
            should_cut,
            ELASTICITY_CUT,
            ELASTICITY_RISE * (step.neutral & sustained["strong"]),
        ),
        "delta_alpha": SLOPE_RISE
        * (update_due & ~sustained["no_surge"] & sustained["modest"]),
        "delta_beta": SLOPE_RISE
        * (update_due & ~sustained["no_discount"] & sustained["loss"]),
    }
    if hasattr(step, "advised"):
        advised_state = {
            "last_cut": state["last_cut"],
            "delta_epsilon": np.where(
                sustained["loss"] & (step.delta_epsilon > 0), 0.0, step.delta_epsilon
            ),
            "delta_alpha": np.where(
                step.surge & sustained["overloaded"] & (step.delta_alpha < 0),
                0.0,
                step.delta_alpha,
            ),
            "delta_beta": step.delta_beta,
        }
        next_state |= {
            name: np.where(step.advised & update_due, values, next_state[name])
            for name, values in advised_state.items()
        }
    rate = settings.learning_rate / (1 + settings.learning_decay * step.step)
    for name, (low, high) in PARAMETER_RANGES.items():
        next_state[name] = (state[name] + rate * next_state[f"delta_{name}"]).clip(
            low, high
        )
    return next_state


def _compute_gain_pct(
    state: dict, step: SimpleNamespace, settings: SimpleNamespace
) -> np.ndarray:
    """Compute the unrounded revenue gain in percent, or NaN if flat-tariff revenue is zero or the regime is unknown."""
    flat_price = settings.baseline_tariff
    low = settings.discount_threshold
    high = settings.surge_threshold
    price = flat_price * (1 + NEUTRAL_MARKUP * (step.u_pred - low) / (high - low))
    price = np.where(
        step.discount, flat_price - state["beta"] * (low - step.u_pred), price
    )
    price = np.where(
        step.surge, flat_price * (1 + state["alpha"] * (step.u_pred - high)), price
    )
    price = price.clip(settings.price_floor, settings.price_cap)
    min_shift = np.where(
        step.surge,
        -MAX_SURGE_LOSS,
        np.where(step.discount, -np.inf, -MAX_NEUTRAL_SHIFT),
    )
    max_shift = np.where(
        step.discount,
        MAX_DISCOUNT_GAIN,
        np.where(step.surge, np.inf, MAX_NEUTRAL_SHIFT),
    )
    demand_shift = (state["epsilon"] * (flat_price - price) / flat_price).clip(
        min_shift, max_shift
    )
    revenue = (
        price
        * settings.kwh_per_session
        * step.demand_volume
        * np.maximum(1 + demand_shift, CAPTIVE_DEMAND)
    )
    flat_revenue = flat_price * settings.kwh_per_session * step.demand_volume
    is_valid = (step.surge | step.discount | step.neutral) & (flat_revenue != 0)
    # Revenue overflow produces NaN. Map it to infinity, because Spark orders NaN above every number.
    return np.where(
        is_valid, np.fmin(100 * (revenue / flat_revenue - 1), np.inf), np.nan
    )
