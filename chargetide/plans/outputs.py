"""Output table names, and the readers and writers that jobs share."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from chargetide.columns import NETWORK_KEYS
from chargetide.operators import advice, pricing
from chargetide.operators.base import MEASURED_QUEUE
from chargetide.operators.utilization import LOAD_COLUMNS
from chargetide.settings import PARAMETERS, Settings
from chargetide.sources import schemas
from chargetide.sources.storage import Folder, MissingInputError

RUN_FINGERPRINT = "basis"
SESSIONS = "sessions"
BASE = "base"
SUMMARY = "profile/summary"
STATISTICS = "profile/statistics"
INSIGHTS = "profile/insights"
OUTCOMES = "outcomes"
TRAJECTORY = "trajectory"
SCORECARD = "scorecard"
DEMAND_MODEL = "demand_model"
TARIFFS = "tariffs"
TARIFF_HISTORY = "tariff_history"

BASE_AUDIT = "reports/base_audit"
REFUSED_NETWORKS = "reports/refused_networks"
FORECAST_ERROR = "reports/forecast_error"
RUN_SUMMARY = "reports/run_summary"
REGIME_MIX = "reports/regime_mix"
SHORTENED_RUNS = "reports/shortened_runs"


def write_base(output: Folder, base: DataFrame) -> DataFrame:
    """Write the base table as CSV, sorted within partitions by network and time step, and return it as stored."""
    return output.write_csv(base.sortWithinPartitions(*NETWORK_KEYS, "time_step"), BASE)


def read_base(output: Folder) -> DataFrame:
    """Read the stored base table. Load columns are optional, and a missing ``is_peak_hour`` column defaults to 0."""
    schema = StructType(list(schemas.BASE)).add(MEASURED_QUEUE, schemas.DOUBLE)
    base = _read_stored_table(
        output,
        BASE,
        schema,
        ("is_peak_hour", *LOAD_COLUMNS, MEASURED_QUEUE),
        "analytical_base",
    )
    return (
        base
        if "is_peak_hour" in base.columns
        else base.withColumn("is_peak_hour", lit(0))
    )


def write_outcomes(
    output: Folder, outcomes: DataFrame, *extra_columns: str
) -> DataFrame:
    """Write a run's outcomes as CSV and return them as stored. Only the file includes the reward components."""
    schema_columns = schemas.OUTCOMES.names
    regime_index = schemas.OUTCOMES.names.index("regime")
    gate_columns = [column for column in extra_columns if column in advice.GATE_COLUMNS]
    columns = (
        *schema_columns[:regime_index],
        *gate_columns,
        *schema_columns[regime_index:],
        *(name for name in extra_columns if name not in gate_columns),
    )
    stored = output.write_csv(
        outcomes.select(*columns, "utilization_component", "congestion_component"),
        OUTCOMES,
    )
    return stored.select(*columns)


def read_outcomes(output: Folder) -> DataFrame:
    """Read the stored outcomes of a pricing run. Parameter columns are optional."""
    return _read_stored_table(
        output, OUTCOMES, schemas.OUTCOMES, PARAMETERS, "a pricing job"
    )


def report_rejected_networks(
    output: Folder, networks: DataFrame, settings: Settings
) -> None:
    """Report the networks whose starting parameters are out of range, with the rejection reason."""
    output.write_csv(
        pricing.get_rejected_rows(
            pricing.resolve_starting_parameters(networks, settings)
        ),
        REFUSED_NETWORKS,
    )


def report_truncated_runs(output: Folder, steps: DataFrame, settings: Settings) -> None:
    """If ``max_steps`` is set, report the networks that exceed it and the number of steps dropped."""
    if settings.max_steps is not None:
        dropped_by_network = steps.filter(col("step") >= settings.max_steps).groupBy(
            *NETWORK_KEYS
        )
        output.write_csv(
            dropped_by_network.agg(count("*").alias("steps_left_out")), SHORTENED_RUNS
        )


def read_headline_scores(output: Folder) -> DataFrame:
    """Read the summary metric columns of the stored scorecard."""
    return _read_stored_table(
        output, SCORECARD, schemas.HEADLINE_SCORES, (), "evaluate_stored_run"
    )


def _read_stored_table(
    output: Folder,
    name: str,
    schema: StructType,
    optional_columns: Collection[str],
    upstream_job: str,
) -> DataFrame:
    if output.finished_at(name) is not None:
        return output.read_csv(name, schema, optional_columns)
    if output.exists(f"{name}.csv"):
        return output.read_csv(f"{name}.csv", schema, optional_columns)
    raise MissingInputError(
        f"{output.root} holds no finished '{name}' table; run {upstream_job} first"
    )
