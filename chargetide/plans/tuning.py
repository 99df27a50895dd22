"""Jobs that tune each network's tariff parameters with the monitoring rule and report tuning diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from chargetide.operators import convergence, tuning
from chargetide.plans import outputs
from chargetide.plans.datasets import Datasets
from chargetide.settings import DEFAULTS, Settings
from chargetide.sources.inputs import InputDir
from chargetide.sources.storage import Folder

# Window sizes evaluated alongside the configured one, to show how much earlier a run could have stopped.
SHORTER_WINDOWS = (3, 12)


def adaptive_tariffs(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the rule-based pricing, scoring and tuning loop until each network converges, and write the outcomes."""
    data = Datasets(spark, input_dir, settings)
    output = Folder(spark, output_dir)
    outputs.report_rejected_networks(output, data.networks, settings)
    outputs.report_truncated_runs(output, data.steps, settings)
    return outputs.write_outcomes(output, data.outcomes)


def trend_signals(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag three-step streaks of losses, gains and overload in each network's fixed-parameter scores."""
    return tuning.flag_trend_signals(Datasets(spark, input_dir, settings).scored)


def propose_adjustments(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the parameter changes that the monitoring rule would make, without applying them."""
    return tuning.propose_adjustments(
        Datasets(spark, input_dir, settings).scored, settings=settings
    )


def stability_checks(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which of the four convergence checks each tuning run passes at each step."""
    return convergence.compute_stability_checks(
        Datasets(spark, input_dir, settings).outcomes, settings=settings
    )


def convergence_point(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the step at which each tuning run converges, for the configured window and for shorter ones."""
    window_sizes = sorted({*SHORTER_WINDOWS, settings.convergence_window})
    return convergence.find_convergence_points(
        Datasets(spark, input_dir, settings).outcomes, window_sizes, settings=settings
    )
