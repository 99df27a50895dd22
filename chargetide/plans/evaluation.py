"""Jobs that evaluate a pricing run: chart series, forecast accuracy and business KPIs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chargetide.columns import NETWORK_KEYS, SLOT_KEYS
from chargetide.operators import backtest, evaluation, pricing
from chargetide.plans import outputs
from chargetide.plans.base import analytical_base
from chargetide.plans.datasets import Datasets
from chargetide.settings import DEFAULTS, PARAMETERS, Settings
from chargetide.sources.inputs import InputDir
from chargetide.sources.storage import Folder, materialize


def tariff_trajectory(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run rule-based tuning, then write its outcomes and chart series."""
    output = Folder(spark, output_dir)
    outputs.write_outcomes(output, Datasets(spark, input_dir, settings).outcomes)
    return chart_stored_outcomes(spark, output.root, settings)


def chart_stored_outcomes(
    spark: SparkSession, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and write price, parameter, gain and utilization series from the outcomes in ``output_dir``."""
    output = Folder(spark, output_dir)
    trajectory = evaluation.build_trajectory(
        outputs.read_outcomes(output), settings=settings
    )
    return output.write_parquet(trajectory, outputs.TRAJECTORY)


def kpi_scorecard(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    parameters: Mapping[str, float] | None = None,
) -> DataFrame:
    """Write the base table and rule-based tuning outcomes, then build a scorecard with one row per network."""
    output = Folder(spark, output_dir)
    base = analytical_base(spark, input_dir, output.root, settings)
    outputs.write_outcomes(
        output, Datasets(spark, input_dir, settings, stored_base=base).outcomes
    )
    return evaluate_stored_run(spark, output.root, settings, parameters)


def evaluate_stored_run(
    spark: SparkSession,
    output_dir: str,
    settings: Settings = DEFAULTS,
    parameters: Mapping[str, float] | None = None,
) -> DataFrame:
    """Write a scorecard for the outcomes and base in ``output_dir``, optionally overriding the final ``parameters``."""
    output = Folder(spark, output_dir)
    outcomes = outputs.read_outcomes(output)
    base = outputs.read_base(output)
    scorecard = evaluation.build_scorecard(
        outcomes, base, settings=settings, parameters=parameters
    )
    return output.write_csv(scorecard, outputs.SCORECARD)


def forecast_accuracy(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the accuracy of the outlooks used to price each network against actual utilization."""
    return evaluation.compute_accuracy(Datasets(spark, input_dir, settings).outcomes)


def kpi_revenue(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute revenue gain and revenue per kWh for the tuned prices against the flat tariff."""
    data = Datasets(spark, input_dir, settings).reusing_base()
    return evaluation.compute_revenue_kpis(
        evaluation.join_with_base(data.outcomes, data.base), settings=settings
    )


def kpi_demand_response(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the utilization change and sessions shifted under the tuned prices at a fixed elasticity."""
    data = Datasets(spark, input_dir, settings).reusing_base()
    return evaluation.compute_response_kpis(
        evaluation.join_with_base(data.outcomes, data.base), settings=settings
    )


def final_parameters(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each network's final tuned parameters, which can seed its next run."""
    return evaluation.get_final_parameters(
        Datasets(spark, input_dir, settings).outcomes
    )


def reprice_base(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Price every hour of the week with each network's final parameters, and estimate the resulting utilization."""
    data = Datasets(spark, input_dir, settings).reusing_base()
    repriced = evaluation.reprice(
        data.base, evaluation.get_final_parameters(data.outcomes), settings=settings
    )
    slot_columns = ("time_step", *SLOT_KEYS, "is_peak_hour", "mean_utilization")
    return repriced.select(
        *NETWORK_KEYS,
        *slot_columns,
        *PARAMETERS,
        "regime",
        "p_new",
        "utilization_after"
    )


def kpi_congestion(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute off-peak uplift and peak queue reduction after repricing the whole week."""
    return evaluation.compute_congestion_kpis(
        reprice_base(spark, input_dir, settings), settings=settings
    )


def off_peak_session_uplift(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the additional off-peak sessions generated by each network's discounts."""
    data = Datasets(spark, input_dir, settings).reusing_base()
    repriced = evaluation.reprice(
        data.base, evaluation.get_final_parameters(data.outcomes), settings=settings
    )
    return evaluation.estimate_off_peak_uplift(repriced, settings=settings)


def tuning_benefit(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare tuned revenue, reward and prices against a baseline with fixed initial parameters."""
    data = Datasets(spark, input_dir, settings).reusing_base()
    return evaluation.compute_tuning_benefit(
        data.outcomes, data.scored, settings=settings
    )


def regime_mix(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the distribution of the three regimes across the base table, pricing steps and tuning outcomes."""
    data = Datasets(spark, input_dir, settings).reusing_base()
    return evaluation.compute_regime_distribution(
        {
            "base": evaluation.classify_regimes(
                data.base, "mean_utilization", settings
            ),
            "steps": evaluation.classify_regimes(data.steps, "u_actual", settings),
            "outcomes": data.outcomes,
        }
    )


def tariff_backtest(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Price each historical hour using only readings available as of its midnight, and report accuracy and gain."""
    data = Datasets(spark, input_dir)
    output = Folder(spark, output_dir)
    hours = backtest.with_point_in_time_forecast(
        materialize(backtest.build_hourly_versions(data.feed))
    )
    accepted = pricing.with_parameters(hours, data.networks, settings)
    priced = output.write_parquet(backtest.price_hours(accepted, settings), "backtest")
    outputs.report_rejected_networks(output, data.networks, settings)
    output.write_csv(evaluation.compute_accuracy_and_gain(priced), "reports/backtest")
    return priced
