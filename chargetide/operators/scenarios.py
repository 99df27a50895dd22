"""What-if analysis: validate candidate tariffs and evaluate them against the weekly profile of each series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    size,
    struct,
)

from chargetide.columns import NETWORK_KEYS, Keys
from chargetide.functions import tariff as formulas
from chargetide.functions.checks import failed_checks
from chargetide.functions.numeric import finite_or_null
from chargetide.operators import pricing
from chargetide.operators.skew import group_limit, with_running_total
from chargetide.settings import DEFAULTS, PARAMETERS, Settings

SCENARIO_FIELDS = (*formulas.TARIFF_FIELDS, *PARAMETERS)

# Broadcast the scenario table only up to this many rows, at about 100 bytes each.
_MAX_BROADCAST_SCENARIOS = 100_000


def validate(scenarios: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fill in each scenario's defaults and list its failed checks. Non-finite values become null."""
    floor = col("price_floor")
    cap = col("price_cap")
    discount_threshold = col("discount_threshold")
    surge_threshold = col("surge_threshold")
    checks = {
        "bounds": (floor > 0) & (floor < cap),
        "baseline": col("baseline_tariff").between(floor, cap),
        "thresholds": (discount_threshold > 0) & (discount_threshold < surge_threshold),
        **pricing.parameter_checks(),
    }
    filled_columns = (
        finite_or_null(coalesce(name, lit(getattr(settings, name)))).alias(name)
        for name in SCENARIO_FIELDS
    )
    checked_df = scenarios.select("scenario_id", *filled_columns).withColumn(
        "problems", failed_checks(checks)
    )
    return checked_df.select(
        "scenario_id",
        *SCENARIO_FIELDS,
        (size("problems") == 0).alias("accepted"),
        "problems",
    )


def sweep_scenarios(
    base: DataFrame,
    validated_df: DataFrame,
    keys: Keys = NETWORK_KEYS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate every accepted scenario against each series' weekly profile, and rank the scenarios by revenue gain.

    Slots are exploded by scenario number and partially aggregated within the same task,
    so only one row per series and scenario is shuffled.
    """
    accepted_df = validated_df.filter("accepted").select(
        "scenario_id", *SCENARIO_FIELDS
    )
    num_scenarios = accepted_df.count()
    skew_condition = (
        lit(True) if num_scenarios > group_limit(base.sparkSession) else None
    )
    numbered_df = with_running_total(
        accepted_df, (), ["scenario_id"], lit(1), "scenario_no", skew_condition
    )

    slots_df = base.filter(isnotnull("mean_utilization")).select(
        *keys,
        "mean_utilization",
        pricing.demand_volume(base, settings).alias("demand_volume"),
        explode(sequence(lit(1), lit(max(num_scenarios, 1)).cast("long"))).alias(
            "scenario_no"
        ),
    )
    tariff = struct(*formulas.TARIFF_FIELDS)
    totals_df = (
        slots_df.join(
            (
                broadcast(numbered_df)
                if num_scenarios <= _MAX_BROADCAST_SCENARIOS
                else numbered_df
            ),
            "scenario_no",
        )
        .transform(pricing.with_price, "mean_utilization", tariff)
        .transform(pricing.with_revenue, settings, tariff)
        .groupBy(*keys, "scenario_id")
        .agg(
            count_if(col("regime") == formulas.SURGE).alias("surge_slots"),
            count_if(col("regime") == formulas.DISCOUNT).alias("discount_slots"),
            F.sum("revenue_baseline").alias("revenue_baseline"),
            F.sum("revenue_new").alias("revenue_new"),
        )
        .withColumn(
            "revenue_gain_pct",
            formulas.gain_pct(col("revenue_new"), col("revenue_baseline")),
        )
    )
    rank_order = [F.round("revenue_gain_pct", 6).desc(), "scenario_id"]
    ranked_df = with_running_total(
        totals_df, keys, rank_order, lit(1), "scenario_rank", skew_condition
    )
    return ranked_df.withColumn("scenario_rank", col("scenario_rank").cast("int"))
