"""Tests for pricing, step scoring and KPIs using hand-calculated examples."""

import pytest
from pyspark.sql.functions import col, lit

from chargetide.operators import evaluation, pricing, scenarios
from chargetide.settings import Settings
from chargetide.sources import schemas
from tests.support import utc_timestamp, base_rows, table, values

NAN = float("nan")


def run_pricing(spark, utilizations, settings=Settings()):
    predictions = table(spark, "u_pred double", [(u,) for u in utilizations])
    return pricing.decide_prices(
        pricing.with_default_parameters(predictions, settings), settings
    )


def test_prices_at_and_around_thresholds(spark):
    decisions = run_pricing(spark, [None, 0.0, 0.3, 0.36, 0.42, 0.48, 0.49, 0.55, 0.7])
    assert values(decisions, "regime", by="u_pred") == [
        None,
        *["discount"] * 2,
        *["neutral"] * 3,
        *["surge"] * 3,
    ]
    prices = values(decisions, "p_new", by="u_pred")
    assert prices == pytest.approx(
        [None, 13.56, 14.76, 15, 15.75, 16.5, 15.6, 19.2, 22]
    )


def test_decisions_include_rationale_and_scalars(spark):
    decisions = run_pricing(spark, [0.18, 0.42125, 0.74])
    assert values(
        decisions, "rationale", "discount_scalar", "surge_scalar", by="u_pred"
    ) == [
        ("Discount: u=18.00% < threshold=36%", 0.5, 0.0),
        ("Neutral: u=42.13% in [36%, 48%]", 0.0, 0.0),
        ("Surge: u=74.00% > threshold=48%", 0.0, 0.5),
    ]


def scored(spark, utilizations, settings=Settings()):
    load_exprs = (
        "u_pred AS u_actual",
        "0.5d AS q_actual",
        "0.2d AS baseline_queue",
        "100d AS demand_volume",
    )
    return pricing.score_steps(
        run_pricing(spark, utilizations, settings).selectExpr("*", *load_exprs),
        settings,
    )


def test_step_score_matches_hand_calculation(spark):
    expected = {
        "demand_shift": -0.07,
        "revenue_baseline": 13_500,
        "revenue_new": 16_070.4,
        "revenue_gain_pct": 19.04,
        "utilization_new": 0.543,
        "congestion_component": 100,
        "reward": -27.9478,
        "pricing_efficiency": 17.856,
    }
    assert scored(spark, [0.55]).select(*expected).first().asDict() == pytest.approx(
        expected
    )


def test_demand_shift_is_capped_per_regime(spark):
    steps = scored(
        spark, [0.0, 0.48, 1.0], Settings(epsilon=5, beta=10, price_floor=12)
    )
    assert values(steps, "p_new", "demand_shift", by="u_pred") == [
        (12, 0.4),
        (16.5, -0.25),
        (22, -0.3),
    ]


def test_missing_parameters_use_defaults_and_invalid_ones_are_rejected(spark):
    rows = [(1, None, None, None, 10.0, 1.0), (2, None, None, 0.09, None, NAN)]
    resolved = pricing.resolve_starting_parameters(table(spark, "networks", rows))
    assert values(resolved, *resolved.columns, by="network_id") == [
        (1, 0.25, 10.0, 1.0, True, []),
        (2, None, None, None, False, ["epsilon", "beta"]),
    ]
    assert pricing.get_rejected_rows(resolved).collect() == [
        (2, "invalid epsilon, beta")
    ]


def test_latest_outlooks_ignore_invalid_rows(spark):
    rows = [
        (1, 1, 0, 0, 0.2, utc_timestamp()),
        (2, 1, 0, 0, 55.0, utc_timestamp()),
        (3, 1, 0, 0, NAN, utc_timestamp(days=1)),
        (4, 1, 0, 0, 0.1, utc_timestamp(days=-1)),
        (5, 1, 7, 0, 0.5, utc_timestamp()),
        (6, 1, 0, 24, 0.5, utc_timestamp()),
        (7, 1, 1, 1, None, utc_timestamp()),
    ]
    latest = pricing.get_latest_outlooks(table(spark, "utilization_outlooks", rows * 2))
    assert values(latest, "outlook_id", "u_pred", by="outlook_id") == [(2, 1.0)]


def test_steps_handle_optional_base_columns(spark):
    overrides = {
        "total_volume": [5, 5, 0, -1],
        "total_kwh": [0, 0, 18, 1],
        "queue_length_proxy": 0.25,
    }
    rows = base_rows([0.7, None, 0.4, 0.4], **overrides)
    slots = table(spark, schemas.BASE, rows).withColumn("u_pred", lit(0.75))

    def collect_steps(base, *columns):
        return values(pricing.as_steps(base), *columns, by="step")

    assert collect_steps(slots, "step", "time_step", "demand_volume") == [
        (0, 0, 5),
        (1, 2, 2),
        (2, 3, 1),
    ]
    assert collect_steps(slots, "q_pred") == [0.25] * 3
    assert collect_steps(slots, "baseline_queue") == pytest.approx([2 / 3] * 3)
    assert collect_steps(
        slots.drop("total_volume", "queue_length_proxy"), "demand_volume", "q_pred"
    )[0] == (1, 2.5)
    with_peak_queue = slots.withColumn("peak_queue", col("time_step") * 3.0)
    assert collect_steps(with_peak_queue, "q_actual", "baseline_queue") == [
        (0.25, 5),
        (6, 5),
        (9, 5),
    ]


def test_calibration_uses_defaults_unless_thresholds_define_three_regimes(spark):
    rows = (
        base_rows([0.1, 0.145, 0.5, 0.7, 0.9])
        + base_rows([0.5] * 3, 2)
        + base_rows([0.0, 0.0, 0.9], 3)
    )
    tariffs = pricing.calibrate_tariffs(
        table(spark, schemas.BASE, rows)
    ).dropDuplicates(["network_id"])
    assert values(
        tariffs, "discount_threshold", "surge_threshold", "calibrated", by="network_id"
    ) == [
        (0.15, 0.7, True),
        *[(0.36, 0.48, False)] * 2,
    ]


def test_sweep_skips_invalid_scenarios_and_breaks_ties_by_id(spark):
    valid_rows = [
        {"scenario_id": 9},
        {"scenario_id": 4, "epsilon": 0.25},
        {"scenario_id": 6, "alpha": 5.0},
    ]
    invalid_rows = [{"scenario_id": 1, "price_cap": float("inf"), "beta": 0.0}]
    validated = scenarios.validate(
        table(spark, "tariff_scenarios", valid_rows + invalid_rows)
    )
    assert values(validated, "price_cap", "problems", by="scenario_id")[0] == (
        None,
        ["bounds", "baseline", "beta"],
    )
    base = table(spark, schemas.BASE, base_rows([0.55, None]))
    assert values(
        scenarios.sweep_scenarios(base, validated), "scenario_id", by="scenario_rank"
    ) == [6, 4, 9]
    assert (
        scenarios.sweep_scenarios(base, validated.filter("not accepted")).count() == 0
    )


@pytest.fixture
def run(spark):
    """Return (outcomes, base) for a run that priced only the last of three slots."""
    base = table(
        spark, schemas.BASE, base_rows([0.35, None, 0.7], total_volume=[1.0, 1.0, 10.0])
    )
    outcome = {
        "network_id": 1,
        "step": 0,
        "time_step": 2,
        "u_pred": 0.6,
        "u_actual": 0.7,
        "p_new": 18.0,
    }
    return (
        table(
            spark,
            schemas.OUTCOMES,
            [outcome | {"epsilon": 0.25, "alpha": 1.0, "beta": 4.0}],
        ),
        base,
    )


def test_scorecard_matches_hand_calculation(run):
    expected = {
        "n_samples": 1,
        "rmse": 0.1,
        "r2": 0,
        "old_revenue": 1350,
        "revenue_gain_pct": 20,
        "utilization_after": 0.665,
        "off_peak_before": 1,
        "off_peak_uplift": 0,
        "queue_before_peak": 1,
        "queue_after_peak": 0.8075,
        "customer_response_rate": 5,
        "sessions_shifted_total": 0.1,
        "pricing_efficiency_dynamic": 18,
        "pricing_efficiency_improvement_pct": 20,
    }
    assert evaluation.build_scorecard(*run).select(
        *expected
    ).first().asDict() == pytest.approx(expected)
    ungrouped = evaluation.build_scorecard(
        *(df.drop("network_id") for df in run), keys=()
    )
    assert ungrouped.select(*expected).first().asDict() == pytest.approx(expected)


def test_scorecard_accepts_full_parameter_override_and_rejects_partial(run):
    (outcomes, base), overrides = run, {"epsilon": 5, "alpha": 4, "beta": 10}
    repriced = evaluation.reprice(
        base, evaluation.get_final_parameters(outcomes, given=overrides)
    )
    assert values(repriced, "utilization_after", by="time_step") == pytest.approx(
        [0.35 * 31 / 30, None, 0]
    )
    scores = evaluation.build_scorecard(outcomes, base, parameters=overrides).first()
    assert (
        scores.off_peak_after,
        scores.queue_after_peak,
        scores.queue_reduction_pct,
    ) == (1, 0, 100)
    with pytest.raises(ValueError, match="all of"):
        evaluation.build_scorecard(*run, parameters={"epsilon": 5})


def test_kpis_handle_legacy_outcomes_and_missing_base_columns(run):
    outcomes, base = run
    joined_on_step = evaluation.join_with_base(
        outcomes.drop("time_step"), base, on="step"
    )
    assert evaluation.compute_revenue_kpis(joined_on_step).first().old_revenue == 135
    without_demand = evaluation.join_with_base(
        outcomes, base.drop("total_volume", "sessions_count")
    )
    assert evaluation.compute_revenue_kpis(without_demand).first().old_revenue == 270
    assert evaluation.compute_response_kpis(without_demand).select(
        "customer_response_rate", "sessions_shifted_total"
    ).first() == (0, 0)
    assert evaluation.get_final_parameters(outcomes.drop("beta")).select(
        "alpha", "beta"
    ).first() == (1.0, 3.928)
