"""Jobs that validate logged adviser replies and apply them in the tuning loop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chargetide.columns import NETWORK_KEYS
from chargetide.operators import advice, evaluation, tuning
from chargetide.plans import outputs
from chargetide.plans.datasets import Datasets
from chargetide.settings import DEFAULTS, Settings
from chargetide.sources.inputs import InputDir, repartition_if_small
from chargetide.sources.storage import Folder


def extract_advice(
    spark: SparkSession, input_dir: InputDir, output_dir: str | None = None
) -> DataFrame:
    """Extract the JSON object from the first parseable reply per step, and report unparseable replies."""
    data = Datasets(spark, input_dir)
    unparseable = advice.find_unparseable_replies(
        repartition_if_small(data.table("advice_replies"))
    )
    Folder(spark, output_dir).write_csv(unparseable, "reports/unreadable_replies")
    return data.advice


def gate_regime_advice(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Override the rule-based regime with the advised one only where the prediction is far from the thresholds."""
    data = Datasets(spark, input_dir, settings)
    gated = advice.gate_regimes(
        data.steps, advice.parse_regime_advice(data.advice), settings=settings
    )
    decision_columns = (
        "rule_regime",
        "advised_regime",
        "gate_open",
        "regime",
        "fallback_used",
    )
    return gated.select(*NETWORK_KEYS, "step", "u_pred", *decision_columns)


def sanitize_delta_advice(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Coerce advised parameter deltas of any JSON type to bounded numbers, or reject the reply."""
    return advice.parse_delta_advice(Datasets(spark, input_dir).advice).drop(
        "reflection"
    )


def advised_tariffs(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune with logged advice, falling back to the rules where it is missing or invalid, and write the outcomes."""
    data = Datasets(spark, input_dir, settings)
    output = Folder(spark, output_dir)
    outputs.report_truncated_runs(output, data.steps, settings)
    return outputs.write_outcomes(
        output, _tune_with_advice(data), *advice.ADVICE_STATUS_COLUMNS
    )


def run_summary(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each advised run: gain, reward, final parameters and how often advice was usable."""
    return evaluation.run_summary(
        _tune_with_advice(Datasets(spark, input_dir, settings))
    )


def decision_audit_trail(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build an audit trail with the price, decision source and rationale for each step of the advised run."""
    outcomes = tuning.tune(
        _build_advised_steps(Datasets(spark, input_dir, settings)), settings=settings
    )
    decision_columns = (
        "step",
        "time_step",
        "u_pred",
        "regime",
        "p_new",
        col("epsilon").alias("elasticity_used"),
    )
    return advice.with_audit_columns(outcomes, settings).select(
        *NETWORK_KEYS, *decision_columns, *advice.AUDIT_COLUMNS
    )


def _build_advised_steps(data: Datasets) -> DataFrame:
    return advice.with_advice(data.steps, data.advice, settings=data.settings)


def _tune_with_advice(data: Datasets) -> DataFrame:
    steps = _build_advised_steps(data).drop("rationale", "reflection")
    return tuning.tune(steps, settings=data.settings, in_lockstep=data.has_many_steps)
