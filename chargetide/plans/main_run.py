"""Jobs that price from the demand model's forecast, and the five-stage end-to-end pipeline."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chargetide.columns import MEASURE_COLUMNS, NETWORK_KEYS
from chargetide.frames import (
    deal_out,
    compute_checksum,
    filter_segment,
    create_single_row_df,
)
from chargetide.models import demand
from chargetide.operators import advice, base, evaluation, pricing, splits, tuning
from chargetide.plans import outputs
from chargetide.plans.base import analytical_base, pooled_base, rebuild_base_from_files
from chargetide.plans.datasets import Datasets
from chargetide.plans.evaluation import chart_stored_outcomes, evaluate_stored_run
from chargetide.plans.ingest import store_sessions
from chargetide.plans.profile import profile_stored_base
from chargetide.settings import DEFAULTS, PARAMETERS, Settings
from chargetide.sources.inputs import InputDir
from chargetide.sources.storage import Folder, list_files, materialize

log = logging.getLogger(__name__)


def forecast_and_price(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the base table, train the demand model, then price, score and tune each network's held-out slots."""
    output = Folder(spark, output_dir)
    analytical_base(spark, input_dir, output.root, settings)
    return price_stored_base(spark, input_dir, output.root, settings)


def advised_forecast_and_price(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Like ``forecast_and_price``, but apply an adviser's logged regimes and parameter deltas where valid."""
    output = Folder(spark, output_dir)
    analytical_base(spark, input_dir, output.root, settings)
    return price_stored_base(spark, input_dir, output.root, settings, advised=True)


def price_stored_base(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str,
    settings: Settings = DEFAULTS,
    advised: bool = False,
) -> DataFrame:
    """Forecast and price the base table in ``output_dir``, and write the outcomes and run reports.

    If ``advised`` is true, logged advice is joined on network and step.
    """
    data = Datasets(spark, input_dir)
    output = Folder(spark, output_dir)
    steps = forecast_steps(output, data.networks, settings)
    advice_columns = ()
    step_counts = steps.groupBy(*NETWORK_KEYS).count()
    if advised:
        steps = advice.with_advice(steps, data.advice, settings=settings).drop(
            "rationale", "reflection"
        )
        advice_columns = (*advice.GATE_COLUMNS, *advice.ADVICE_STATUS_COLUMNS)
    outputs.report_truncated_runs(output, steps, settings)
    outcomes = outputs.write_outcomes(
        output,
        tuning.tune_with_step_counts(steps, step_counts, settings),
        *advice_columns,
    )
    output.write_csv(evaluation.run_summary(outcomes), outputs.RUN_SUMMARY)
    output.write_csv(
        evaluation.compute_regime_distribution({"outcomes": outcomes}),
        outputs.REGIME_MIX,
    )
    return outcomes


def forecast_steps(
    output: Folder, networks: DataFrame, settings: Settings
) -> DataFrame:
    """Return the stored base table's test split as pricing steps with predictions, and report rejected networks."""
    slots = outputs.read_base(output)
    invalid_networks = pricing.get_rejected_rows(
        pricing.resolve_starting_parameters(networks, settings)
    )
    undersized_networks = splits.too_small(slots, demand.TARGET, settings=settings)
    output.write_csv(
        invalid_networks.unionByName(undersized_networks), outputs.REFUSED_NETWORKS
    )

    model = demand.DemandModel(settings)
    test_predictions = materialize(
        filter_segment(demand.split_and_predict(slots, model), split_name=splits.TEST)
    )
    output.write_csv(model.error_report(test_predictions), outputs.FORECAST_ERROR)
    accepted_slots = deal_out(
        pricing.with_parameters(test_predictions, networks, settings), NETWORK_KEYS
    )
    return pricing.as_steps(accepted_slots, settings=settings).select(
        *NETWORK_KEYS, *pricing.STEP_COLUMNS, *PARAMETERS
    )


def pooled_scorecard(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast, price and score all networks pooled under a single tariff, and return one scorecard row."""
    slots = materialize(pooled_base(spark, input_dir, settings))
    test_predictions = filter_segment(
        demand.split_and_predict(slots, demand.DemandModel(settings), ()),
        split_name=splits.TEST,
    )
    steps = pricing.as_steps(test_predictions, (), settings).select(
        *pricing.STEP_COLUMNS
    )
    outcomes = materialize(
        tuning.tune(pricing.with_default_parameters(steps, settings), (), settings)
    )
    return evaluation.build_scorecard(outcomes, slots, (), settings)


@dataclass(frozen=True)
class _Stage:
    name: str
    tables: tuple[str, ...]
    run: Callable[[], DataFrame]


def full_run(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    from_files: bool = False,
) -> DataFrame:
    """Run all five stages from raw inputs to scorecard, and return each network's status and headline scores.

    A rerun with the same output directory skips each stage whose tables are committed and no older than
    those of the upstream stage. If the settings or any input file have changed, all stages are rerun.
    With ``from_files``, the base table is built from delivered files instead of input tables.
    """
    data = Datasets(spark, input_dir, settings)
    output = Folder(spark, output_dir)
    upstream_finished_at = run_started_at = _record_run_fingerprint(
        data, output, from_files
    )

    def build_base() -> DataFrame:
        if from_files:
            return rebuild_base_from_files(spark, input_dir, output.root, settings)
        sessions = store_sessions(data, output, not_before=run_started_at)
        return outputs.write_base(
            output, base.analytical_base(sessions, data.feed, settings=settings)
        )

    profile_tables = (outputs.SUMMARY, outputs.STATISTICS, outputs.INSIGHTS)
    pricing_tables = (
        outputs.REFUSED_NETWORKS,
        outputs.OUTCOMES,
        outputs.RUN_SUMMARY,
        outputs.REGIME_MIX,
    )
    stages = (
        _Stage("base", (outputs.BASE,), build_base),
        _Stage(
            "profile", profile_tables, lambda: profile_stored_base(spark, output.root)
        ),
        _Stage(
            "pricing",
            pricing_tables,
            lambda: price_stored_base(spark, input_dir, output.root, settings),
        ),
        _Stage(
            "charts",
            (outputs.TRAJECTORY,),
            lambda: chart_stored_outcomes(spark, output.root, settings),
        ),
        _Stage(
            "scorecard",
            (outputs.SCORECARD,),
            lambda: evaluate_stored_run(spark, output.root, settings),
        ),
    )
    for stage in stages:
        finished_at = [output.finished_at(table) for table in stage.tables]
        if all(
            timestamp is not None and timestamp >= upstream_finished_at
            for timestamp in finished_at
        ):
            log.info("Skipping the finished stage '%s'", stage.name)
        else:
            log.info("Running the stage '%s'", stage.name)
            stage.run()
        upstream_finished_at = max(output.finished_at(table) for table in stage.tables)

    parameters = pricing.resolve_starting_parameters(data.networks, settings)
    return evaluation.build_run_status(
        outputs.read_base(output), parameters, outputs.read_headline_scores(output)
    )


def _record_run_fingerprint(data: Datasets, output: Folder, from_files: bool) -> int:
    """Persist a fingerprint of the settings and input files, and return when it last changed (epoch ms)."""
    sources = (
        ("session_files", "matrix_files", *MEASURE_COLUMNS)
        if from_files
        else ("charging_sessions", "zone_readings")
    )
    input_names = filter(
        data.inputs.has, (*sources, "charging_zones", "time_index", "networks")
    )
    checksums = {
        name: compute_checksum(list_files(data.spark, data.inputs.path(name)))
        for name in input_names
    }
    fingerprint = f"{data.settings}, {checksums}"
    if (
        not output.finished(outputs.RUN_FINGERPRINT)
        or output.read_json(outputs.RUN_FINGERPRINT, "basis string").first().basis
        != fingerprint
    ):
        output.write_json(
            create_single_row_df(data.spark, basis=fingerprint), outputs.RUN_FINGERPRINT
        )
    return output.finished_at(outputs.RUN_FINGERPRINT)
