"""Tests for the five-stage model-based pricing pipeline, the live adviser and the CLI."""

import json
import shutil

import pytest
from pyspark.sql.functions import isnull, lit

from chargetide import cli
from chargetide.models import demand
from chargetide.operators import evaluation
from chargetide.plans import main_run, outputs, stored_model
from chargetide.plans.live_advice import REPLY_LOG, live_advised_tariffs
from chargetide.settings import Settings
from chargetide.sources import schemas
from chargetide.sources.storage import Folder, MissingInputError
from tests.support import (
    assert_tables_equal,
    utc_timestamp,
    run_duckdb_statement,
    write_part_file,
    create_input_folder,
    sample,
    time_index,
    values,
    make_zone_row,
)

FAST_SETTINGS = Settings(trees=3)


@pytest.fixture(scope="module")
def three_networks(tmp_path_factory):
    """Create inputs where network 1 has a full week, network 2 an invalid alpha, and network 3 too few slots."""
    hours_by_network = {1: 168, 2: 40, 3: 12}
    slots = [
        (network, hour)
        for network, count in hours_by_network.items()
        for hour in range(count)
    ]
    return create_input_folder(
        tmp_path_factory.mktemp("inputs"),
        networks=[{"network_id": 2, "alpha": 99.0}],
        time_index=time_index(168),
        charging_zones=[
            make_zone_row(network, capacity=30) for network in hours_by_network
        ],
        zone_readings=[
            (network, network, hour + 1, float(hour % 24), 5.0, utc_timestamp())
            for network, hour in slots
        ],
        charging_sessions=[
            (
                "s",
                network,
                "A",
                utc_timestamp(hours=hour).isoformat(),
                None,
                9.0,
                utc_timestamp(),
            )
            for network, hour in slots
        ],
    )


def test_resumed_run_matches_uninterrupted_run(
    spark, three_networks, tmp_path, monkeypatch
):
    output = Folder(spark, tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr(main_run, "chart_stored_outcomes", None)
        with pytest.raises(TypeError):
            main_run.full_run(spark, three_networks, output.root, FAST_SETTINGS)
    (tmp_path / outputs.REGIME_MIX / "_SUCCESS").unlink()
    finish_times = {
        table: output.finished_at(table)
        for table in (outputs.BASE, outputs.INSIGHTS, outputs.OUTCOMES)
    }

    resumed_df = main_run.full_run(spark, three_networks, output.root, FAST_SETTINGS)
    assert [
        table
        for table, finish_time in finish_times.items()
        if output.finished_at(table) != finish_time
    ] == [outputs.OUTCOMES]
    assert_tables_equal(
        resumed_df, main_run.full_run(spark, three_networks, settings=FAST_SETTINGS)
    )

    assert values(
        resumed_df,
        "base_rows",
        "status",
        "steps_run",
        "off_peak_before",
        by="network_id",
    ) == [
        (168, "priced", 68, 77),
        (40, "bad_parameters", 0, None),
        (12, "too_small", 0, None),
    ]
    priced_row = resumed_df.where("status = 'priced'").first()
    assert priced_row.pricing_efficiency_dynamic == pytest.approx(
        15 * (1 + priced_row.revenue_gain_pct / 100)
    )
    rejected_df = spark.read.csv(output.path(outputs.REFUSED_NETWORKS), header=True)
    assert values(rejected_df, "reason", by="network_id") == [
        "invalid alpha",
        "12 rows leave fewer than 10 to test",
    ]


@pytest.fixture(scope="module")
def learned_run(spark, three_networks):
    return main_run.forecast_and_price(spark, three_networks, settings=FAST_SETTINGS)


def test_changed_settings_or_new_input_files_invalidate_completed_run(spark, tmp_path):
    session = ("s", 1, "A", utc_timestamp().isoformat(), None, 2.0, utc_timestamp())
    tables = {
        "charging_sessions": [session],
        "zone_readings": [(1, 1, 1, 5.0, 1.0, utc_timestamp())],
    }
    input_dir = create_input_folder(tmp_path / "in", time_index=time_index(1), **tables)
    output = Folder(spark, tmp_path / "out")

    def run_and_get_revenue(**overrides):
        main_run.full_run(spark, input_dir, output.root, Settings(**overrides))
        return outputs.read_base(output).first().base_revenue

    assert (run_and_get_revenue(), run_and_get_revenue(baseline_tariff=20)) == (30, 40)
    write_part_file(input_dir, "charging_sessions", [session])
    assert run_and_get_revenue(baseline_tariff=20) == 80


def test_advised_run_without_advice_matches_model_based_run(
    spark, three_networks, learned_run
):
    advised_df = main_run.advised_forecast_and_price(
        spark, three_networks, settings=FAST_SETTINGS
    )
    assert_tables_equal(
        advised_df.where("fallback_used").select(learned_run.columns), learned_run
    )


def test_logged_advice_overrides_regime_and_updates_parameter(
    spark, three_networks, learned_run, tmp_path
):
    input_dir = shutil.copytree(three_networks, tmp_path / "in")
    surge_step = learned_run.where("u_pred > 0.6").first().step
    # These replies are synthetic test data.
    replies = [
        (1, 1, surge_step, "regime", 1, '{"regime": "neutral"}', utc_timestamp()),
        (3, 1, 4, "delta", 1, "No idea.", utc_timestamp()),
    ]
    write_part_file(
        input_dir,
        "advice_replies",
        replies + [(2, 1, 2, "delta", 1, '{"delta_alpha": 0.1}', utc_timestamp())] * 2,
    )
    steps = (
        main_run.advised_forecast_and_price(
            spark, str(input_dir), settings=FAST_SETTINGS
        )
        .orderBy("step")
        .collect()
    )
    assert [
        (step.step, step.regime) for step in steps if step.regime != step.rule_regime
    ] == [(surge_step, "neutral")]
    assert [step.update_advised for step in steps[:5]] == [
        None,
        None,
        True,
        False,
        False,
    ]
    assert (steps[2].alpha, steps[3].alpha) == (4, pytest.approx(4 + 0.1 * 0.1 / 1.002))


def test_saved_model_prices_raw_files_without_refitting(
    spark, medium_dir, tmp_path, monkeypatch
):
    model_dir = str(tmp_path / "trained")
    output_dir = str(tmp_path / "priced")
    with pytest.raises(MissingInputError, match="run train_demand_model first"):
        stored_model.price_delivered_files(
            spark, medium_dir, output_dir, model_dir=model_dir
        )
    tariffs_df = stored_model.price_from_stored_model(spark, medium_dir, model_dir)
    monkeypatch.delattr(demand.DemandModel, "fit")
    assert_tables_equal(
        stored_model.price_delivered_files(
            spark, medium_dir, output_dir, model_dir=model_dir
        ),
        tariffs_df,
    )

    rebuilt_rows = run_duckdb_statement(
        medium_dir, "rebuild_base_from_files"
    ).to_pylist()
    base_by_slot = {(row["network_id"], row["time_step"]): row for row in rebuilt_rows}
    for slot in tariffs_df.collect():
        base_row = base_by_slot[slot.network_id, slot.time_step]
        u_pred = slot.u_pred
        surge = 15 + 15 * slot.alpha * (u_pred - 0.48)
        discount = 15 - slot.beta * (0.36 - u_pred)
        neutral = 10.5 + 12.5 * u_pred
        volume = (
            base_row["total_volume"]
            if base_row["total_volume"] > 0
            else max(1, base_row["total_kwh"] / 9)
        )
        assert slot.p_new == pytest.approx(
            min(surge, 22) if u_pred > 0.48 else discount if u_pred < 0.36 else neutral
        )
        assert (slot.u_actual, slot.revenue_baseline) == pytest.approx(
            (base_row["mean_utilization"], 135 * volume)
        )
    report = spark.read.csv(
        f"{output_dir}/{outputs.FORECAST_ERROR}", header=True, inferSchema=True
    ).first()
    assert (report.trees, report.n_samples, report.within_bound) == (
        300,
        tariffs_df.dropna().count(),
        True,
    )


def test_model_based_run_prices_held_out_slots_in_order(learned_run):
    outcomes_pdf = learned_run.orderBy("step").toPandas()
    assert outcomes_pdf.step.tolist() == list(range(68))
    assert outcomes_pdf.time_step.is_monotonic_increasing
    assert outcomes_pdf.u_actual.tolist() == pytest.approx(
        outcomes_pdf.hour_of_day / 30
    )
    assert ((outcomes_pdf.regime == "surge") == (outcomes_pdf.u_pred > 0.48)).all()
    assert outcomes_pdf.beta.iloc[0] == 4 < outcomes_pdf.beta.iloc[-1]


def test_model_based_run_matches_rule_based_run_given_same_predictions(
    spark, medium_dir, tmp_path
):
    output = Folder(spark, tmp_path / "out")
    replay_dir = tmp_path / "replayed"
    status_df = main_run.full_run(spark, medium_dir, output.root, Settings(trees=20))
    outcomes_df = outputs.read_outcomes(output)
    outlooks_df = evaluation.join_with_base(
        outcomes_df, outputs.read_base(output)
    ).selectExpr(
        "step AS outlook_id",
        "network_id",
        "day_of_week",
        "hour_of_day",
        "u_pred AS expected_utilization",
    )
    for name in schemas.INPUTS.keys() - {"utilization_outlooks"}:
        write_part_file(replay_dir, name, sample(medium_dir, name))
    write_part_file(
        replay_dir,
        "utilization_outlooks",
        outlooks_df.withColumn("issued_at", lit(utc_timestamp())).toArrow(),
    )

    assert_tables_equal(
        outcomes_df, run_duckdb_statement(replay_dir, "adaptive_tariffs")
    )
    score_cols = [
        "network_id",
        "off_peak_before",
        "rmse",
        "revenue_gain_pct",
        "pricing_efficiency_dynamic",
    ]
    assert_tables_equal(
        status_df.where("status = 'priced'").select(score_cols),
        run_duckdb_statement(replay_dir, "kpi_scorecard").select(score_cols),
    )


def test_pooled_scorecard_returns_one_row_for_all_networks(spark, three_networks):
    (scores,) = main_run.pooled_scorecard(
        spark, three_networks, FAST_SETTINGS
    ).collect()
    assert (scores.n_samples, scores.off_peak_before) == (68, 77)
    assert scores.r2 > 0.8
    assert scores.pricing_efficiency_improvement_pct == pytest.approx(
        scores.revenue_gain_pct
    )


def test_pricing_raises_when_base_table_is_missing(spark, three_networks, tmp_path):
    with pytest.raises(MissingInputError, match="run analytical_base first"):
        main_run.price_stored_base(spark, three_networks, str(tmp_path))


def test_live_advice_is_applied_and_replayed_from_log_on_rerun(
    spark, three_networks, tmp_path
):
    # Stub for a hosted model; its replies are synthetic test data.
    def stub_adviser(prompt):
        context = json.loads(prompt[prompt.index("{") :])
        if "recent" not in context:
            return '```json\n{"regime": "neutral", "rationale": "Hold the price."}\n```'
        if context["recent"][-1]["step"] == 3:
            raise TimeoutError
        return json.dumps(
            {"delta_alpha": 1, "reflection": f"alpha was {context['alpha']:.3f}"}
        )

    settings = Settings(trees=3, max_steps=5)
    outcomes_df = live_advised_tariffs(
        spark, three_networks, stub_adviser, str(tmp_path), settings
    )
    assert set(values(outcomes_df, "regime", "rationale", by="step")) == {
        ("neutral", "Hold the price.")
    }
    assert values(outcomes_df, "update_advised", "reflection", by="step") == [
        *[(None, None)] * 2,
        (True, "alpha was 4.000"),
        (False, None),
        (True, "alpha was 4.010"),
    ]
    reply_log_df = spark.read.parquet(str(tmp_path / REPLY_LOG / "*"))
    assert values(
        reply_log_df.where(isnull("reply")), "step", "attempt", by="attempt"
    ) == [(3, 1), (3, 2), (3, 3)]

    first_run = outcomes_df.toArrow()
    assert_tables_equal(
        live_advised_tariffs(
            spark, three_networks, lambda prompt: "{}", str(tmp_path), settings
        ),
        first_run,
    )


def test_cli_runs_job_with_setting_overrides(spark, three_networks, tmp_path):
    io_args = ["--input", three_networks, "--output", str(tmp_path)]
    assert cli.main(["session_profile", *io_args, "--set", "baseline_tariff=20"]) == 0
    assert (
        spark.read.parquet(str(tmp_path / "results/session_profile"))
        .first()
        .base_revenue
        == 180
    )


def test_cli_runs_all_stages_from_raw_files(spark, small_dir, tmp_path):
    assert (
        cli.main(
            [
                "full_run",
                "--input",
                small_dir,
                "--output",
                str(tmp_path),
                "--from-files",
                "--set=trees=1",
            ]
        )
        == 0
    )
    assert_tables_equal(
        outputs.read_base(Folder(spark, tmp_path)),
        run_duckdb_statement(small_dir, "rebuild_base_from_files"),
    )
    assert (
        spark.read.parquet(str(tmp_path / "results/full_run")).first().status
        == "priced"
    )


def test_cli_fails_on_missing_inputs_and_invalid_settings(spark, tmp_path, capsys):
    io_args = ["--input", str(tmp_path / "nowhere"), "--output", str(tmp_path)]
    assert cli.main(["full_run", *io_args]) == 1
    with pytest.raises(SystemExit, match="2"):
        cli.main(["full_run", *io_args, "--set", "price_cap=5"])
    assert "price_floor < price_cap" in capsys.readouterr().err


def test_saved_model_predictions_are_computed_once_for_report_and_tariffs(
    spark, small_dir, written_plans
):
    stored_model.price_from_stored_model(
        spark, small_dir, settings=Settings(trees=1, tree_depth=1)
    )
    assert sum("AS u_pred" in plan for plan in written_plans.values()) == 1


def test_held_out_predictions_are_not_recomputed_for_pricing(
    spark, three_networks, tmp_path, plan_of
):
    main_run.analytical_base(spark, three_networks, str(tmp_path))
    steps_df = main_run.forecast_steps(
        Folder(spark, tmp_path),
        main_run.Datasets(spark, three_networks).networks,
        FAST_SETTINGS,
    )
    assert "UDF" not in plan_of(steps_df.select("u_pred"))
    assert steps_df.count() == 68
