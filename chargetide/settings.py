"""Configuration for pricing, tuning and forecasting, validated on construction."""

import math
from dataclasses import asdict, dataclass

# The three tuned parameters and their inclusive bounds:
# price elasticity of demand, surge slope and discount slope.
PARAMETER_RANGES = {"epsilon": (0.1, 5.0), "alpha": (1.0, 10.0), "beta": (1.0, 10.0)}
PARAMETERS = tuple(PARAMETER_RANGES)


@dataclass(frozen=True)
class Settings:
    """Settings for a run. Invalid values raise ``ValueError`` on construction, before any job starts."""

    # Tariff: prices per kWh, and the utilization thresholds for discount and surge pricing.
    baseline_tariff: float = 15.0
    price_floor: float = 10.0
    price_cap: float = 22.0
    discount_threshold: float = 0.36
    surge_threshold: float = 0.48
    kwh_per_session: float = 9.0

    # Default initial parameters for a series that does not specify its own.
    epsilon: float = 0.25
    alpha: float = 4.0
    beta: float = 4.0

    # Weights of the three reward components.
    revenue_weight: float = 0.33
    utilization_weight: float = 0.33
    congestion_weight: float = 0.34

    # Tuning: the step size is learning_rate / (1 + learning_decay * step).
    learning_rate: float = 0.1
    learning_decay: float = 0.001
    max_steps: int | None = None

    # Convergence: limits that must hold over the last `convergence_window` steps.
    convergence_window: int = 40
    max_gain_variance: float = 1.0
    max_parameter_change: float = 0.01
    max_utilization_std: float = 0.15
    max_utilization: float = 0.8
    max_queue_ratio: float = 0.8

    # Fixed elasticity used to compare KPIs across runs, regardless of each run's learned value.
    kpi_elasticity: float = 0.25

    # Train/test splits.
    train_ratio: float = 0.6
    seed: int = 42

    # Boosted demand model. Trees in the same round are fitted to the same residuals and share passes over the data.
    trees: int = 300
    trees_per_round: int = 20
    tree_depth: int = 6
    tree_rate: float = 0.05
    tree_sampling: float = 0.8

    # Audit thresholds: an audited rebuild withholds a network if the share of slots or sessions it loses,
    # or the mean shift in its slot utilization, exceeds these limits.
    max_lost_share: float = 0.1
    max_utilization_shift: float = 0.1

    def __post_init__(self) -> None:
        values = [value for value in asdict(self).values() if value is not None]
        rules = {
            "every setting must be finite": all(
                math.isfinite(value) for value in values
            ),
            "0 < price_floor < price_cap": 0 < self.price_floor < self.price_cap,
            "price_floor <= baseline_tariff <= price_cap": self.price_floor
            <= self.baseline_tariff
            <= self.price_cap,
            "0 < discount_threshold < surge_threshold": 0
            < self.discount_threshold
            < self.surge_threshold,
            "kwh_per_session > 0": self.kwh_per_session > 0,
            "learning_rate >= 0 and learning_decay >= 0": self.learning_rate >= 0
            and self.learning_decay >= 0,
            "max_steps >= 1": self.max_steps is None or self.max_steps >= 1,
            "convergence_window >= 2": self.convergence_window >= 2,
            "0 < train_ratio < 1": 0 < self.train_ratio < 1,
            "trees, trees_per_round and tree_depth >= 1": min(
                self.trees, self.trees_per_round, self.tree_depth
            )
            >= 1,
            "0 < tree_rate <= 1": 0 < self.tree_rate <= 1,
            "0 < tree_sampling <= 1": 0 < self.tree_sampling <= 1,
            "0 <= max_lost_share <= 1": 0 <= self.max_lost_share <= 1,
            "max_utilization_shift >= 0": self.max_utilization_shift >= 0,
        }
        for name, (low, high) in PARAMETER_RANGES.items():
            rules[f"{low} <= {name} <= {high}"] = low <= getattr(self, name) <= high
        violations = [rule for rule, is_valid in rules.items() if not is_valid]
        if violations:
            raise ValueError("Invalid settings; expected " + "; ".join(violations))


DEFAULTS = Settings()
