"""Streaming pricing jobs: update published tariffs from outlooks and tune parameters from pricing steps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    format_string,
    inline,
    lag,
    lit,
    raise_error,
    struct,
    when,
)

from chargetide.columns import NETWORK_KEYS, SLOT_KEYS, SLOTS_PER_WEEK
from chargetide.frames import deal_out, position
from chargetide.functions import monitor
from chargetide.operators import pricing, tuning
from chargetide.plans.datasets import Datasets
from chargetide.settings import DEFAULTS, PARAMETERS, Settings
from chargetide.sources.inputs import InputDir
from chargetide.sources.storage import Folder, materialize
from chargetide.sources.versioned import UpsertTable
from chargetide.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_TARIFFS_SCHEMA = """
    network_id bigint, hour_of_day int, day_of_week int, outlook_id bigint, issued_at timestamp,
    u_pred double, regime string, p_new double, rationale string
"""
_STEPS_SCHEMA = """
    network_id bigint, step bigint, time_step bigint, u_pred double, u_actual double,
    q_actual double, baseline_queue double, demand_volume double
"""
_TUNING_STATE_SCHEMA = f"""
    network_id bigint,
    recent array<struct<{_STEPS_SCHEMA}, epsilon double, alpha double, beta double, memory {monitor.STATE_TYPE}>>
"""
_OUTCOMES_SCHEMA = """
    network_id bigint, step bigint, time_step bigint, epsilon double, alpha double, beta double,
    regime string, p_new double, revenue_gain_pct double, reward double, converged boolean
"""

_TUNING_STREAM_NAME = "adaptive_tariffs"
STEP_INBOX = f"{_TUNING_STREAM_NAME}/steps"


def stream_live_tariffs(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Reprice a slot whenever a newer outlook arrives, and upsert the result into the published tariff table.

    Streaming state holds the latest outlook per network and slot, so stale outlooks have no effect.
    """
    datasets = Datasets(spark, input_dir)
    output = Folder(spark, output_dir)
    name = "live_tariffs"
    tariffs_table = UpsertTable(
        output, f"{name}/table", _TARIFFS_SCHEMA, (*NETWORK_KEYS, *SLOT_KEYS)
    )
    networks_df = datasets.networks

    def process_batch(batch_df: DataFrame, version: int) -> None:
        # Materialize the batch first: a join may skip rows, but streaming state is only committed once all rows are read.
        outlooks_df = output.write_parquet(batch_df, f"{name}/last_batch")
        tariffs_table.upsert(
            pricing.decide_prices(
                pricing.with_parameters(outlooks_df, networks_df, settings), settings
            ),
            version,
        )

    latest_outlooks_stream = pricing.get_latest_outlooks(
        datasets.inputs.stream("utilization_outlooks", pace.files_per_batch)
    )
    run_stream(latest_outlooks_stream, process_batch, output, name, pace, "update")
    return tariffs_table.read()


def stream_adaptive_tariffs(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    steps_per_batch: int = 56,
) -> DataFrame:
    """Write the week's pricing steps to the inbox in batches, tuning every network after each batch."""
    output = Folder(spark, output_dir)
    first_step_by_batch = {
        f"{STEP_INBOX}/from_{first_step}": first_step
        for first_step in range(0, SLOTS_PER_WEEK, steps_per_batch)
    }
    pending_batches = [
        batch_name
        for batch_name in first_step_by_batch
        if not output.finished(batch_name)
    ]
    if pending_batches:
        steps_df = materialize(
            Datasets(spark, input_dir, settings).steps.drop(*PARAMETERS)
        )
        for batch_name in pending_batches:
            first_step = first_step_by_batch[batch_name]
            output.write_parquet(
                steps_df.filter(
                    col("step").between(first_step, first_step + steps_per_batch - 1)
                ),
                batch_name,
            )
            tune_arriving_steps(spark, input_dir, output.root, settings)
    return tune_arriving_steps(spark, input_dir, output.root, settings)


def tune_arriving_steps(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Resume each network's tuning with the new steps in folders under ``adaptive_tariffs/steps``.

    A network's steps must arrive without gaps. The convergence check looks back
    ``2 * convergence_window - 1`` steps, so state is limited to that many steps, each with its starting
    parameters and monitor state. Each batch runs the standard tuning loop over the stored and new steps,
    and skips networks with no new steps.
    """
    output = Folder(spark, output_dir)
    networks_df = Datasets(spark, input_dir).networks
    state_table = UpsertTable(
        output, f"{_TUNING_STREAM_NAME}/state", _TUNING_STATE_SCHEMA, NETWORK_KEYS
    )
    outcomes_table = UpsertTable(
        output,
        f"{_TUNING_STREAM_NAME}/table",
        _OUTCOMES_SCHEMA,
        (*NETWORK_KEYS, "step"),
    )

    def process_batch(steps_df: DataFrame, version: int) -> None:
        state_df = state_table.read(
            version - 1, steps_df.select(*NETWORK_KEYS).distinct()
        ).select(inline("recent"))
        previous_steps_df = state_df.withColumn("is_new", lit(False))
        new_steps_df = pricing.with_parameters(steps_df, networks_df, settings)
        new_steps_df = new_steps_df.withColumns(
            {"memory": monitor.initial_state(), "is_new": lit(True)}
        )
        use_lockstep = tuning.should_use_lockstep(spark, steps_df.count())
        tuned_df = tuning.tune(
            deal_out(previous_steps_df.unionByName(new_steps_df), NETWORK_KEYS),
            settings=settings,
            in_lockstep=use_lockstep,
        )
        validated_df = output.write_parquet(
            _assert_contiguous_steps(tuned_df), f"{_TUNING_STREAM_NAME}/last_batch"
        )

        outcomes_table.upsert(validated_df.filter("is_new"), version)
        ranked_df = validated_df.withColumn("age", position(NETWORK_KEYS, desc("step")))
        recent_by_network = ranked_df.filter(
            col("age") < 2 * settings.convergence_window - 1
        ).groupBy(*NETWORK_KEYS)
        state_table.upsert(
            recent_by_network.agg(
                collect_list(struct(*state_df.columns)).alias("recent")
            ),
            version,
        )

    run_stream(
        output.stream_parquet(f"{STEP_INBOX}/*", _STEPS_SCHEMA, pace.files_per_batch),
        process_batch,
        output,
        _TUNING_STREAM_NAME,
        pace,
    )
    return outcomes_table.read()


def _assert_contiguous_steps(tuned_df: DataFrame) -> DataFrame:
    """Fail the batch before any outcome is written if a network has a missing or duplicate step."""
    step = col("step")
    previous_plus_one = (
        lag(step).over(Window.partitionBy(*NETWORK_KEYS).orderBy(step)) + 1
    )
    expected_step = coalesce(previous_plus_one, when(col("is_new"), 0).otherwise(step))
    error_message = format_string(
        "Network %d sent step %d where step %d was due",
        *NETWORK_KEYS,
        step,
        expected_step,
    )
    return tuned_df.withColumn(
        "step", when(step == expected_step, step).otherwise(raise_error(error_message))
    )
