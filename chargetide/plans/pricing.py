"""Jobs that set and score prices with fixed parameters, using planners' utilization outlooks as predictions."""

from pyspark.sql import DataFrame, SparkSession

from chargetide.columns import NETWORK_KEYS, SLOT_KEYS
from chargetide.operators import pricing, scenarios, sketches, slopes, stations
from chargetide.plans import outputs
from chargetide.plans.datasets import Datasets
from chargetide.settings import DEFAULTS, PARAMETERS, Settings
from chargetide.sources.inputs import InputDir
from chargetide.sources.storage import Folder, materialize


def network_parameters(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the starting parameters of every network that is configured or has outlooks, and report rejections."""
    data = Datasets(spark, input_dir)
    configured_networks = data.networks
    active_networks = (
        data.table("utilization_outlooks").select(*NETWORK_KEYS).distinct()
    )
    outputs.report_rejected_networks(
        Folder(spark, output_dir), configured_networks, settings
    )
    return pricing.resolve_starting_parameters(
        configured_networks.join(active_networks, list(NETWORK_KEYS), "full"), settings
    )


def latest_outlooks(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Deduplicate utilization outlooks to the latest revision per network and slot, for use in pricing."""
    return pricing.get_latest_outlooks(
        Datasets(spark, input_dir).table("utilization_outlooks")
    )


def tariff_decisions(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign a regime, price and audit reason to each predicted slot of every accepted network."""
    return pricing.decide_prices(
        Datasets(spark, input_dir, settings).outlooks, settings
    )


def pricing_steps(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each network's ordered pricing steps, with predicted and actual load and queue estimates."""
    return Datasets(spark, input_dir, settings).steps.drop(*PARAMETERS)


def score_tariffs(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every price against the actual load with the starting parameters held fixed."""
    return Datasets(spark, input_dir, settings).scored.select(
        *NETWORK_KEYS,
        "step",
        "time_step",
        "u_pred",
        "u_actual",
        "regime",
        "p_new",
        "demand_shift",
        "revenue_baseline",
        "revenue_new",
        "revenue_gain_pct",
        "utilization_new",
        "utilization_component",
        "congestion_component",
        "reward",
        "pricing_efficiency",
    )


def network_tariff_card(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the price and expected revenue per hour of the week from each network's mean utilization and slopes.

    Networks with invalid parameters are excluded.
    """
    data = Datasets(spark, input_dir, settings)
    slots = data.base.select(
        *NETWORK_KEYS, *SLOT_KEYS, "mean_utilization", "total_volume", "total_kwh"
    )
    accepted_slots = pricing.with_parameters(
        slots.dropna(subset="mean_utilization"), data.networks, settings
    )
    return pricing.build_tariff_card(accepted_slots, settings).drop("total_kwh")


def calibrated_tariffs(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Calibrate each network's thresholds to its utilization quartiles, and use them to price its weekly slots."""
    return pricing.calibrate_tariffs(
        Datasets(spark, input_dir, settings).base, settings=settings
    )


def optimal_tariff_slopes(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the surge and discount slopes that maximize each network's reward, and report rejected networks."""
    data = Datasets(spark, input_dir, settings)
    outputs.report_rejected_networks(Folder(spark, output_dir), data.networks, settings)
    return slopes.find_optimal_slopes(materialize(data.steps), settings=settings)


def approx_zone_thresholds(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Recalibrate each network's thresholds daily from all its zone readings to date, with at most 1% rank error."""
    return sketches.approx_thresholds_to_date(
        Datasets(spark, input_dir).feed.timed_features()
    )


def validate_scenarios(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply defaults to the tariff scenarios and validate them, giving a reason for each invalid one."""
    return scenarios.validate(
        Datasets(spark, input_dir).table("tariff_scenarios"), settings
    )


def scenario_sweep(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank valid tariff scenarios by revenue gain over each network's weekly slots, and report invalid ones."""
    validated = validate_scenarios(spark, input_dir, settings)
    Folder(spark, output_dir).write_csv(
        pricing.get_rejected_rows(validated, ["scenario_id"]),
        "reports/skipped_scenarios",
    )
    return scenarios.sweep_scenarios(
        Datasets(spark, input_dir, settings).base, validated, settings=settings
    )


def session_billing(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bill actual sessions at their slot's dynamic price, and compare each station's revenue with the flat tariff."""
    decisions = tariff_decisions(spark, input_dir, settings)
    return stations.bill_sessions(
        Datasets(spark, input_dir).sessions, decisions, settings
    )
