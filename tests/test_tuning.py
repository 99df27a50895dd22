"""Tests for the tuning loop against a sequential reference implementation, and for parsing and applying advice."""

import json
import random
from statistics import fmean, pstdev, pvariance

import pyarrow as pa
import pytest

from chargetide.operators import advice, convergence, pricing, tuning
from chargetide.plans.advice import advised_tariffs
from chargetide.settings import Settings
from chargetide.sources import schemas
from tests.support import (
    assert_tables_equal,
    utc_timestamp,
    run_duckdb_statement,
    write_part_file,
    sample,
    table,
    values,
)

STEPS_SCHEMA = """
    network_id long, step long, u_pred double, u_actual double, q_actual double, baseline_queue double,
    demand_volume double, epsilon double, alpha double, beta double
"""
ADVISED_STEPS_SCHEMA = f"{STEPS_SCHEMA}, regime string, advice struct<epsilon:double,alpha:double,beta:double>"


def make_series(predictions, network_id=1, **fields):
    step_defaults = {
        "u_actual": 0.4,
        "q_actual": 0.0,
        "baseline_queue": 0.0,
        "demand_volume": 7.0,
    }
    initial_params = {"epsilon": 0.25, "alpha": 4.0, "beta": 4.0}
    common_fields = {"network_id": network_id} | step_defaults | initial_params | fields
    return [common_fields | {"step": n, "u_pred": u} for n, u in enumerate(predictions)]


def run_reference_tuning(steps, window):
    epsilon, alpha, beta = (steps[0][name] for name in ("epsilon", "alpha", "beta"))
    history, last_decrease_step, streak = [], None, 0
    for step in steps:
        n = step["step"]
        u = step["u_pred"]
        regime = step["regime"]
        prices = {
            "surge": 15 + 15 * alpha * (u - 0.48),
            "discount": 15 - beta * (0.36 - u),
            "neutral": 10.5 + 12.5 * u,
        }
        price = min(22, max(10, prices[regime]))
        low, high = {
            "surge": (-0.3, 9),
            "discount": (-9, 0.4),
            "neutral": (-0.25, 0.25),
        }[regime]
        demand_shift = min(high, max(low, epsilon * (1 - price / 15)))
        gain = round(100 * (price / 15 * max(0.01, 1 + demand_shift) - 1), 9)
        scores = {
            "revenue_gain_pct": gain,
            "utilization_new": min(1, max(0, step["u_actual"] + demand_shift / 10)),
        }
        history.append(
            step | {"epsilon": epsilon, "alpha": alpha, "beta": beta} | scores
        )

        recent = {
            name: [row[name] for row in history[-window:]] for name in history[-1]
        }
        param_changes = [
            abs(a - b)
            for name in ("epsilon", "alpha", "beta")
            for a, b in zip(recent[name], recent[name][1:])
        ]
        is_stable = (
            len(history) >= window
            and pvariance(recent["revenue_gain_pct"]) < 1
            and max(param_changes) < 0.01
            and pstdev(recent["utilization_new"]) < 0.15
            and max(recent["utilization_new"]) < 0.8
            and fmean(recent["q_actual"]) < 0.8 * step["baseline_queue"]
        )
        streak = streak + 1 if is_stable else 0
        yield history[-1] | {"converged": streak == window}
        if streak == window:
            return
        if n < 2:
            continue

        gains = [row["revenue_gain_pct"] for row in history[-3:]]
        regimes = [row["regime"] for row in history[-3:]]
        if step["advice"]:
            d_epsilon, d_alpha, d_beta = step["advice"].values()
            if max(gains) < 0:
                d_epsilon = min(d_epsilon, 0)
            if regime == "surge" and all(row["u_actual"] > 0.8 for row in history[-3:]):
                d_alpha = max(d_alpha, 0)
        else:
            d_epsilon = 0.01 if regime == "neutral" and min(gains) > 2 else 0
            if (
                regime == "neutral"
                and max(gains) < 0
                and (last_decrease_step is None or n - last_decrease_step > 4)
            ):
                d_epsilon, last_decrease_step = -0.02, n
            d_alpha = 0.05 if "surge" in regimes and max(gains) < 5 else 0
            d_beta = 0.05 if "discount" in regimes and max(gains) < 0 else 0
        learning_rate = 0.1 / (1 + n / 1000)
        epsilon = min(5.0, max(0.1, epsilon + learning_rate * d_epsilon))
        alpha = min(10.0, max(1.0, alpha + learning_rate * d_alpha))
        beta = min(10.0, max(1.0, beta + learning_rate * d_beta))


def make_random_series(rng, network_id):
    initial_params = {
        "epsilon": rng.choice([0.1, 0.25, 2.0, 5.0]),
        "alpha": rng.choice([1.0, 10.0]),
        "beta": rng.uniform(1, 10),
    }
    steps = make_series(
        [None] * rng.randint(1, 90),
        network_id,
        baseline_queue=rng.choice([0.0, 0.5]),
        **initial_params,
    )
    predicted = 0.45
    actual = 0.9
    advice_probability = rng.choice([0, 0.5])
    for step in steps:
        if rng.random() < 0.2:
            predicted = rng.choice([0.0, 0.2, 0.36, 0.45, 0.48, 0.49, 0.9])
            actual = rng.choice([0.3, 0.55, 0.9, 1.2])
        regime = (
            "surge"
            if predicted > 0.48
            else "discount" if predicted < 0.36 else "neutral"
        )
        deltas = {
            name: rng.uniform(-limit, limit)
            for name, limit in advice.DELTA_LIMITS.items()
        }
        step.update(
            u_pred=predicted,
            u_actual=actual,
            q_actual=max(0.0, 10 * (actual - 0.5)),
            regime=(
                rng.choice(["surge", "neutral", "discount"])
                if rng.random() < advice_probability / 5
                else regime
            ),
            advice=deltas if rng.random() < advice_probability else None,
        )
    return steps


@pytest.mark.parametrize("stretch, longest_arrays", [(90, []), (29, [29, 29, 29, 2])])
def test_tuning_unordered_series_matches_sequential_reference(
    spark, monkeypatch, stretch, longest_arrays
):
    materialized_dfs = []
    materialize = tuning.materialize
    monkeypatch.setattr(tuning, "_STEPS_PER_STRETCH", stretch)
    monkeypatch.setattr(
        tuning,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    rng = random.Random(11)
    networks = [make_random_series(rng, network_id) for network_id in range(120)]
    expected = pa.Table.from_pylist(
        [row for steps in networks for row in run_reference_tuning(steps, window=5)]
    )
    assert 10 < sum(expected["converged"].to_pylist()) < 100

    rows = [step for steps in networks for step in steps]
    rng.shuffle(rows)
    outcomes_df = tuning.tune(
        table(spark, ADVISED_STEPS_SCHEMA, rows),
        settings=Settings(convergence_window=5),
        longest=90,
    )
    columns = [
        "network_id",
        "step",
        "epsilon",
        "alpha",
        "beta",
        "revenue_gain_pct",
        "utilization_new",
        "converged",
    ]
    assert_tables_equal(outcomes_df.select(columns), expected.select(columns))
    assert [
        df.selectExpr("max(size(item))").first()[0] for df in materialized_dfs
    ] == longest_arrays


def test_lockstep_mode_exactly_matches_default_mode_with_advice(spark, plan_of):
    rng = random.Random(6)
    rows = [
        step for network_id in range(40) for step in make_random_series(rng, network_id)
    ]
    for step in rows:
        step["u_actual"] = rng.choice([step["u_actual"], 0.9, 0.9, 0.9])
    for step in rng.sample(rows, 200):
        step[rng.choice(["demand_volume", "u_actual"])] = rng.choice(
            [None, 0.0, float("nan")]
        )
    steps_df = table(spark, ADVISED_STEPS_SCHEMA, rows)

    def collect_trajectory(df):
        return values(
            df, "epsilon", "alpha", "beta", "memory", by=["network_id", "step"]
        )

    lockstep_df = tuning.run_tuning_loop(steps_df, in_lockstep=True)
    assert "lambdafunction" not in plan_of(lockstep_df)
    assert collect_trajectory(lockstep_df) == collect_trajectory(
        tuning.run_tuning_loop(steps_df)
    )


@pytest.mark.parametrize(("length", "can_converge"), [(4, False), (5, True)])
def test_convergence_check_is_skipped_for_runs_too_short_to_converge(
    spark, plan_of, length, can_converge
):
    stable_fields = {
        "u_pred": 0.5,
        "u_actual": 0.5,
        "q_actual": 0.0,
        "baseline_queue": 1.0,
        "regime": "neutral",
    }
    template_row = make_random_series(random.Random(1), 1)[0] | stable_fields
    steps_df = table(
        spark,
        f"{STEPS_SCHEMA}, regime string",
        [template_row | {"step": step} for step in range(length)],
    )
    settings = Settings(convergence_window=3)
    outcomes_df = tuning.tune_with_step_counts(
        steps_df, steps_df.groupBy("network_id").count(), settings
    )
    assert ("var_pop" in plan_of(outcomes_df)) == can_converge
    assert values(outcomes_df, "converged", by="step") == [False] * (length - 1) + [
        can_converge
    ]
    assert_tables_equal(
        outcomes_df.drop("memory"),
        tuning.tune(steps_df, settings=settings).drop("memory"),
    )


def test_lockstep_mode_exactly_matches_default_mode(spark, monkeypatch, plan_of):
    rng = random.Random(4)
    rows = [
        step for network_id in range(60) for step in make_random_series(rng, network_id)
    ]
    for step in rng.sample(rows, 200):
        step[rng.choice(["demand_volume", "u_actual"])] = rng.choice([None, 0.0])
    steps_df = table(spark, f"{STEPS_SCHEMA}, regime string", rows)

    def collect_trajectory(df):
        return values(
            df,
            "epsilon",
            "alpha",
            "beta",
            "memory",
            "reward",
            by=["network_id", "step"],
        )

    expected = collect_trajectory(tuning.run_tuning_loop(steps_df))
    lockstep_df = tuning.run_tuning_loop(steps_df, in_lockstep=True)
    assert "lambdafunction" not in plan_of(lockstep_df)
    assert collect_trajectory(lockstep_df) == expected
    monkeypatch.setattr(tuning, "_STEPS_PER_STRETCH", 60)
    assert (
        collect_trajectory(
            tuning.run_tuning_loop(steps_df, longest=90, in_lockstep=True)
        )
        == expected
    )


def test_zero_learning_rate_matches_fixed_parameter_scoring(spark):
    steps_df = table(
        spark, STEPS_SCHEMA, make_series([0.1, 0.2, 0.3, 0.45, 0.46, 0.47, 0.6])
    )
    expected_df = pricing.score_steps(pricing.with_price(steps_df, "u_pred"))
    assert_tables_equal(
        tuning.tune(steps_df, settings=Settings(learning_rate=0)).select(
            expected_df.columns
        ),
        expected_df,
    )


def test_consecutive_neutral_losses_reduce_elasticity_every_fifth_step(spark):
    scored_df = pricing.score_steps(
        pricing.with_price(
            table(spark, STEPS_SCHEMA, make_series([0.45] * 14, epsilon=2.0)), "u_pred"
        )
    )
    assert values(
        tuning.propose_adjustments(scored_df).filter("delta_epsilon < 0"),
        "step",
        by="step",
    ) == [2, 7, 12]
    signals = values(
        tuning.flag_trend_signals(scored_df),
        "all_losses",
        "all_modest",
        "any_surge",
        by="step",
    )
    assert signals[:3] == [
        (False, False, False),
        (False, False, False),
        (True, True, False),
    ]


def test_convergence_requires_two_consecutive_stable_windows_and_nonzero_baseline_queue(
    spark,
):
    stable_series = make_series([0.36] * 12, 1, baseline_queue=1.0)
    spike_series = make_series([0.36] * 4 + [0.9] + [0.36] * 7, 2, baseline_queue=1.0)
    steps_df = table(
        spark, STEPS_SCHEMA, stable_series + spike_series + make_series([0.36] * 12, 3)
    )
    last_steps_df = (
        tuning.tune(steps_df, settings=Settings(convergence_window=3))
        .groupBy("network_id")
        .max("step")
    )
    assert values(last_steps_df, "max(step)", by="network_id") == [4, 9, 11]
    convergence_df = convergence.find_convergence_points(tuning.tune(steps_df), [3])
    assert values(
        convergence_df,
        "stable_steps",
        "longest_streak",
        "converged_step",
        by="network_id",
    ) == [
        (10, 10, 4),
        (7, 5, 9),
        (0, 0, None),
    ]


def test_tuning_stops_at_max_steps(spark):
    assert (
        tuning.tune(
            table(spark, STEPS_SCHEMA, make_series([0.4] * 9)),
            settings=Settings(max_steps=4),
        ).count()
        == 4
    )


def run_advice_extraction(spark, kind, replies):
    rows = [
        (step, 1, step, kind, 1, reply, utc_timestamp())
        for step, reply in enumerate(replies)
    ]
    return advice.extract_advice(table(spark, "advice_replies", rows))


def test_extracts_json_object_from_code_fences_and_prose(spark):
    # These adviser replies are synthetic test data.
    replies = {
        'Sure! {"a": {"b": "}"}} Done.': '{"a": {"b": "}"}}',
        '```\n{"draft": 1}\n```\n```json\n{ "a" : 1 }\n```{"c": 3}': '{ "a" : 1 }',
        '{"x": 0} ```JSON\n{"a": 1}': '{"a": 1}',
        '```\nthinking\n```\n{"a": 1}': None,
        **dict.fromkeys(
            [
                '{"a": 1} or {"a": 2}',
                "{'a': 1}",
                '{"a": 1,}',
                '{"a": NaN}',
                '{"a": 1',
                "} {",
                "",
                None,
            ]
        ),
    }
    assert values(
        run_advice_extraction(spark, "regime", replies), "advice_json", by="step"
    ) == list(replies.values())


def test_selects_first_parseable_attempt_and_deduplicates_replies(spark):
    # These adviser replies are synthetic test data.
    attempts = [
        (9, 1, "oops"),
        (8, 2, '{"n": 8}'),
        (7, 2, '{"n": 7}'),
        (1, 3, '{"n": 1}'),
    ]
    rows = [
        (reply_id, 1, 0, "delta", attempt, reply, utc_timestamp())
        for reply_id, attempt, reply in attempts * 2
    ]
    (row,) = advice.extract_advice(table(spark, "advice_replies", rows)).collect()
    assert (row.replies, row.reply_id, row.attempt, row.advice_json) == (
        4,
        7,
        2,
        '{"n": 7}',
    )


def test_advised_regimes_apply_only_far_from_thresholds(spark):
    # These adviser replies are synthetic test data.
    cases = [
        (0.558, '{"regime": "discount"}', ("discount", "surge", False)),
        (
            0.559,
            '{"regime": "surge", "regime": "discount"}',
            ("discount", "discount", False),
        ),
        (0.264, '{"regime": "Surge"}', ("invalid", "discount", False)),
        (0.263, '{"regime": null}', ("invalid", "discount", True)),
        (0.1, '{"inner": {"regime": "surge"}}', ("neutral", "neutral", False)),
        (0.4, "no idea", (None, "neutral", True)),
    ]
    regimes_df = advice.parse_regime_advice(
        run_advice_extraction(spark, "regime", [reply for _, reply, _ in cases])
    )
    gated_df = advice.gate_regimes(
        table(spark, STEPS_SCHEMA, make_series([u for u, _, _ in cases])), regimes_df
    )
    assert values(gated_df, "advised_regime", "regime", "fallback_used", by="step") == [
        case[2] for case in cases
    ]


def test_advised_deltas_of_any_type_are_clamped_or_rejected(spark):
    accepted = [(0.02, 0.02), (-7, -0.1), (True, 0.1), (False, 0), (" +5e-2\n", 0.05)]
    accepted += [(["0.03", "x"], 0.03), ([True], 0.1)]
    defaulted = [(value, 0) for value in (None, [], {"by": 1})]
    rejected = [
        (value, None)
        for value in ("a little", "5%", "", "NaN", "true", [None], [[1]], [{}])
    ]
    cases = accepted + defaulted + rejected
    # These adviser replies are synthetic test data.
    replies = [
        json.dumps({"delta_alpha": value, "delta_epsilon": 1}) for value, _ in cases
    ]
    deltas_df = advice.parse_delta_advice(
        run_advice_extraction(spark, "delta", replies)
    )
    assert values(
        deltas_df, "accepted", "delta_epsilon", "delta_alpha", "delta_beta", by="step"
    ) == [
        (
            (False, None, None, None)
            if delta is None
            else (True, 0.05, pytest.approx(delta), 0)
        )
        for _, delta in cases
    ]


def test_falls_back_to_rules_when_advice_table_is_missing(spark, small_dir, tmp_path):
    for name in schemas.INPUTS.keys() - {"advice_replies"}:
        write_part_file(tmp_path, name, sample(small_dir, name))
    outcomes_df = advised_tariffs(spark, str(tmp_path))
    assert outcomes_df.filter("update_advised or not fallback_used").count() == 0
    assert_tables_equal(
        outcomes_df.drop("fallback_used", "update_advised"),
        run_duckdb_statement(small_dir, "adaptive_tariffs"),
    )
