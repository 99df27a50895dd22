"""Tests that validate the optimal tariff slopes against a fine-grained grid search."""

import numpy as np
import pytest

from chargetide.operators.slopes import find_optimal_slopes
from chargetide.plans import pricing
from chargetide.plans.datasets import Datasets
from tests.support import assert_tables_equal, table

STEPS_SCHEMA = (
    "network_id long, step long, u_pred double, u_actual double, q_actual double, baseline_queue double, "
    "demand_volume double, epsilon double, alpha double, beta double"
)
GRID = np.linspace(1, 10, 9001)[:, None]


def scored(steps: list[dict], alpha, beta) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean reward and total revenue of the steps. Each slope may be a scalar or a column vector."""
    u_pred, u_actual, q_actual, baseline_queue, volume, epsilon = np.array(
        [list(step.values())[2:8] for step in steps]
    ).T
    regime_masks = [u_pred > 0.48, u_pred < 0.36]
    price = np.select(
        regime_masks,
        [15 * (1 + alpha * (u_pred - 0.48)), 15 - beta * (0.36 - u_pred)],
        15 + 12.5 * (u_pred - 0.36),
    )
    price = price.clip(10, 22)
    shift = -epsilon * (price - 15) / 15
    shift = np.select(
        regime_masks,
        [np.maximum(shift, -0.3), np.minimum(shift, 0.4)],
        shift.clip(-0.25, 0.25),
    )
    revenue_gain = price * (1 + shift) / 15 - 1
    utilization_delta = (u_actual + 0.1 * shift).clip(0, 1) - u_actual
    congestion = np.minimum(
        (q_actual - baseline_queue) / np.maximum(baseline_queue, 0.1), 1
    )
    return (33 * (revenue_gain + utilization_delta) - 34 * congestion).mean(axis=-1), (
        price * 9 * volume * (1 + shift)
    ).sum(axis=-1)


def check_against_grid_search(optimal_slopes, rows: list[dict]) -> int:
    """Verify each network's result against a grid search and return how many have a multimodal reward in alpha."""
    results = optimal_slopes.collect()
    multimodal_count = 0
    assert sorted(row.network_id for row in results) == sorted(
        {row["network_id"] for row in rows}
    )
    for row in results:
        steps = [step for step in rows if step["network_id"] == row.network_id]
        start = (steps[0]["alpha"], steps[0]["beta"])
        best = (row.alpha_best, row.beta_best)
        assert row[1:5] == (len(steps), steps[0]["epsilon"], *start)
        assert (row.reward_start, row.revenue_start) == pytest.approx(
            scored(steps, *start)
        )
        assert (row.reward_best, row.revenue_best) == pytest.approx(
            scored(steps, *best)
        )
        assert row.revenue_baseline == pytest.approx(
            135 * sum(step["demand_volume"] for step in steps)
        )
        assert row.reward_best >= row.reward_start and 1 <= min(best) <= max(best) <= 10
        assert best[0] == start[0] or any(step["u_pred"] > 0.48 for step in steps)
        assert best[1] == start[1] or any(step["u_pred"] < 0.36 for step in steps)

        alpha_rewards = scored(steps, GRID, best[1])[0]
        beta_rewards = scored(steps, best[0], GRID)[0]
        assert max(alpha_rewards.max(), beta_rewards.max()) <= row.reward_best + 1e-4
        gradient_signs = np.sign(np.diff(alpha_rewards).round(9))
        multimodal_count += (np.diff(gradient_signs[gradient_signs != 0]) > 0).any()
    return multimodal_count


def test_optimal_slopes_match_or_beat_grid_search(spark):
    rng, rows = np.random.default_rng(0), []
    for network_id in range(150):
        parameters = rng.choice([0.1, 0.25, 0.6, 0.7, 0.8, 1.5, 5]), *rng.uniform(
            1, 10, 2
        )
        low, high = [(0, 1), (0.5, 0.65), (0, 0.4), (0.36, 0.48)][network_id % 4]
        for step in range(rng.integers(1, 30)):
            u_actual = rng.choice([0.0, 0.01, 0.5, 0.99, 1.01, -0.01])
            rows.append(
                (
                    network_id,
                    step,
                    rng.uniform(low, high),
                    u_actual,
                    *rng.uniform(0, 2, 3),
                    *parameters,
                )
            )
    steps = table(spark, STEPS_SCHEMA, rows)
    optimal_slopes = find_optimal_slopes(steps)
    assert check_against_grid_search(optimal_slopes, steps.toArrow().to_pylist()) > 10
    ungrouped = find_optimal_slopes(steps.filter("network_id = 1"), keys=())
    assert_tables_equal(
        ungrouped, optimal_slopes.filter("network_id = 1").drop("network_id")
    )


def test_optimal_slopes_job_matches_grid_search_on_sample_data(spark, small_dir):
    steps = (
        Datasets(spark, small_dir)
        .steps.select(table(spark, STEPS_SCHEMA, []).columns)
        .toArrow()
        .to_pylist()
    )
    check_against_grid_search(pricing.optimal_tariff_slopes(spark, small_dir), steps)
