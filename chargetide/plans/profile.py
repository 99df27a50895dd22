"""Jobs that profile demand: base table statistics, daily and weekly patterns, and text insights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string

from chargetide.columns import NETWORK_KEYS
from chargetide.operators import (
    periods,
    profiling,
    sessions,
    stations,
    statistics,
    utilization,
)
from chargetide.plans import outputs
from chargetide.plans.base import analytical_base
from chargetide.plans.datasets import Datasets
from chargetide.settings import DEFAULTS, Settings
from chargetide.sources.inputs import InputDir, repartition_if_small
from chargetide.sources.storage import Folder, materialize


def eda_report(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and write the base table, then publish each network's summary, statistics and insights."""
    output = Folder(spark, output_dir)
    analytical_base(spark, input_dir, output.root, settings)
    return profile_stored_base(spark, output.root)


def profile_stored_base(spark: SparkSession, output_dir: str) -> DataFrame:
    """Publish the headline summary, statistics and insights for the base table in ``output_dir``."""
    output = Folder(spark, output_dir)
    base = outputs.read_base(output)
    summary = profiling.build_headline_summary(base)
    output.write_csv(profiling.unpivot_metrics(summary), outputs.SUMMARY)
    output.write_csv(statistics.describe(base), outputs.STATISTICS)
    _write_insights(output, profiling.build_insight_lines(base))
    return summary


def insight_lines(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a text report with seven lines of key insights per network."""
    lines = materialize(
        profiling.build_insight_lines(Datasets(spark, input_dir, settings).base)
    )
    _write_insights(Folder(spark, output_dir), lines)
    return lines


def _write_insights(output: Folder, lines: DataFrame) -> None:
    sorted_lines = lines.repartition(*NETWORK_KEYS).sortWithinPartitions(
        *NETWORK_KEYS, "line_no"
    )
    output.write_text(
        sorted_lines.select(
            format_string("Network %d | %s", *NETWORK_KEYS, "line_text")
        ),
        outputs.INSIGHTS,
    )


def describe_base(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact quartiles of each base column, per network."""
    return statistics.describe(Datasets(spark, input_dir, settings).base)


def base_histograms(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute 30-bin histograms of utilization, energy per session and revenue per session for each network."""
    return statistics.compute_histograms(Datasets(spark, input_dir, settings).base)


def base_correlations(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each network's correlation matrix of demand, revenue, utilization and calendar columns."""
    return statistics.compute_correlations(Datasets(spark, input_dir, settings).base)


def peak_hour_report(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Report the base table's size and utilization range, and whether session and utilization peaks coincide."""
    return profiling.build_peak_hour_report(Datasets(spark, input_dir).base)


def intraday_profile(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate demand, volatility, revenue and energy by network and hour of day."""
    return profiling.build_intraday_profile(Datasets(spark, input_dir, settings).base)


def weekly_patterns(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Compare demand between weekdays and weekends by hour, and across the days of the week."""
    return profiling.compute_weekly_patterns(Datasets(spark, input_dir).base)


def peak_comparison(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each network's sessions, utilization and revenue between peak and off-peak hours."""
    return profiling.compare_peak_to_off_peak(Datasets(spark, input_dir, settings).base)


def demand_heatmap(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Pivot each network's session counts by hour of day and day of week."""
    return profiling.build_demand_heatmap(Datasets(spark, input_dir).base)


def utilization_bands(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Count each network's slots in the low, middle and high utilization bands."""
    return profiling.utilization_bands(Datasets(spark, input_dir).base)


def cumulative_revenue(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the running total of flat-tariff revenue over each network's slots."""
    return profiling.compute_cumulative_revenue(
        Datasets(spark, input_dir, settings).base
    )


def period_volatility(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Compute the level and volatility of utilization in each network's peak, shoulder and off-peak hours."""
    return periods.compute_period_volatility(
        utilization.hourly_utilization(Datasets(spark, input_dir).feed)
    )


def daily_demand_trend(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Compute each network's daily sessions and energy, with a 7-day moving average and week-over-week change."""
    return sessions.compute_daily_demand(Datasets(spark, input_dir).sessions)


def station_utilization(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Compute the fraction of each day that each station is connected, to identify underused and overloaded days."""
    raw_sessions = repartition_if_small(
        Datasets(spark, input_dir).table("charging_sessions")
    )
    return stations.station_utilization(sessions.clean_sessions(raw_sessions))
