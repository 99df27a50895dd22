"""Demand profiling on the base table. Each series has at most 168 rows there, so group sizes are bounded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    format_string,
    get,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    stack,
    stddev_samp,
    try_divide,
    when,
)

from chargetide.columns import NETWORK_KEYS, Keys
from chargetide.frames import alias_columns, cumulative_window
from chargetide.functions.clock import DAY_NAMES
from chargetide.functions.numeric import format_fixed_point, zero_if_null
from chargetide.functions.tariff import (
    DISCOUNT,
    NEUTRAL,
    OVERLOADED_THRESHOLD,
    SURGE,
    UNDERUSED_THRESHOLD,
)
from chargetide.operators.base import with_unit_ratios
from chargetide.operators.sessions import flag_peak_hours

# Utilization bands, each with an exclusive lower bound and an inclusive upper bound.
BANDS = {
    DISCOUNT: (0.0, UNDERUSED_THRESHOLD),
    NEUTRAL: (UNDERUSED_THRESHOLD, OVERLOADED_THRESHOLD),
    SURGE: (OVERLOADED_THRESHOLD, 1.0),
}

WEEKDAYS = tuple(name.lower() for name in DAY_NAMES)
WHOLE_DAY = -1


def _is_peak() -> Column:
    return col("is_peak_hour") == 1


def _hours_where(condition: Column) -> Column:
    return sort_array(collect_set(when(condition, col("hour_of_day"))))


def _mean_where(condition: Column, column: str) -> Column:
    return avg(when(condition, col(column)))


def _band_counts() -> dict[str, Column]:
    utilization = col("mean_utilization")
    return {
        f"{band}_slots": count_if((utilization > low) & (utilization <= high))
        for band, (low, high) in BANDS.items()
    }


def _headline_aggregates() -> dict[str, Column]:
    return {
        "total_records": F.count("*"),
        "total_sessions": F.sum("sessions_count"),
        "total_kwh": F.sum("total_kwh"),
        "total_revenue": F.sum("base_revenue"),
        "mean_sessions": avg("sessions_count"),
        "mean_kwh": avg("total_kwh"),
        "mean_revenue": avg("base_revenue"),
        "mean_kwh_per_session": avg("kwh_per_session"),
        "mean_revenue_per_session": avg("revenue_per_session"),
        "utilization_mean": avg("mean_utilization"),
        "utilization_std": stddev_samp("mean_utilization"),
        "utilization_min": F.min("mean_utilization"),
        "utilization_max": F.max("mean_utilization"),
        **_band_counts(),
        "peak_hours": _hours_where(_is_peak()),
        "peak_hour_count": size(_hours_where(_is_peak())),
    }


def _peak_aggregates() -> dict[str, Column]:
    is_peak = _is_peak()
    metric_columns = {
        "sessions": "sessions_count",
        "utilization": "mean_utilization",
        "revenue": "base_revenue",
    }
    means = {
        f"{period}_{label}": _mean_where(condition, column)
        for label, column in metric_columns.items()
        for period, condition in (("peak", is_peak), ("offpeak", ~is_peak))
    }
    peak_sessions = zero_if_null(F.sum(when(is_peak, col("sessions_count"))))
    return {
        **means,
        "session_uplift_pct": 100
        * (try_divide(means["peak_sessions"], means["offpeak_sessions"]) - 1),
        "peak_slot_pct": try_divide(100 * count_if(is_peak), F.count("*")),
        "peak_session_pct": try_divide(100 * peak_sessions, F.sum("sessions_count")),
    }


def build_headline_summary(base: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Summarize each series: demand totals and means, utilization statistics, band counts and peak hours."""
    return (
        with_unit_ratios(base)
        .groupBy(*keys)
        .agg(*alias_columns(_headline_aggregates()))
    )


def unpivot_metrics(summary: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Unpivot a summary with one row per series into ``metric`` and ``value`` string columns."""
    metrics = [column for column in summary.columns if column not in keys]
    string_df = summary.withColumns(
        {column: col(column).cast("string") for column in metrics}
    )
    return string_df.unpivot(list(keys), metrics, "metric", "value")


def compare_peak_to_off_peak(base: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Compute peak and off-peak means, the session uplift, and the peak share of slots and sessions."""
    return base.groupBy(*keys).agg(*alias_columns(_peak_aggregates()))


def build_peak_hour_report(base: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Report the peak hours by session count, the peak hours by utilization, and their overlap."""
    hourly_df = base.groupBy(*keys, "hour_of_day").agg(
        F.count("*").alias("slots"),
        F.min("mean_utilization").alias("lowest"),
        F.max("mean_utilization").alias("highest"),
        F.round(avg("mean_utilization"), 6).alias("level"),
        bool_or(_is_peak()).alias("is_session_peak"),
    )
    report_df = (
        flag_peak_hours(hourly_df, "level", keys)
        .groupBy(*keys)
        .agg(
            F.sum("slots").alias("base_rows"),
            F.min("lowest").alias("utilization_min"),
            F.max("highest").alias("utilization_max"),
            _hours_where(col("is_session_peak")).alias("session_peaks"),
            _hours_where(_is_peak()).alias("utilization_peaks"),
        )
    )
    return report_df.withColumn(
        "shared_peaks",
        sort_array(array_intersect("session_peaks", "utilization_peaks")),
    )


def build_intraday_profile(base: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Aggregate demand, its standard deviation across days of the week, revenue and energy by hour of day."""
    return base.groupBy(*keys, "hour_of_day").agg(
        avg("sessions_count").alias("sessions_mean"),
        F.round(stddev_samp("sessions_count"), 9).alias("sessions_std"),
        avg("mean_utilization").alias("utilization_mean"),
        F.round(stddev_samp("mean_utilization"), 9).alias("utilization_std"),
        avg("base_revenue").alias("revenue_mean"),
        F.sum("total_kwh").alias("total_kwh"),
    )


def compute_weekly_patterns(base: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Aggregate demand by weekday/weekend, both hourly and for the whole day (hour -1), and by day of week."""
    day_type = when(col("is_weekend") == 1, "weekend").otherwise("weekday")
    day_name = get(lit(list(WEEKDAYS)), "day_of_week")
    whole_day = lit(WHOLE_DAY)
    segments = stack(
        lit(3), day_type, col("hour_of_day"), day_type, whole_day, day_name, whole_day
    )
    return (
        base.select(
            *keys,
            "sessions_count",
            "mean_utilization",
            segments.alias("segment", "hour_of_day"),
        )
        .groupBy(*keys, "segment", "hour_of_day")
        .agg(
            F.count("*").alias("slots"),
            avg("sessions_count").alias("sessions_mean"),
            avg("mean_utilization").alias("utilization_mean"),
        )
    )


def build_demand_heatmap(base: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Pivot session counts to one row per hour and one column per day of week. Missing slots are null."""
    day_columns = {
        name: _mean_where(col("day_of_week") == day, "sessions_count")
        for day, name in enumerate(WEEKDAYS)
    }
    return base.groupBy(*keys, "hour_of_day").agg(*alias_columns(day_columns))


def utilization_bands(base: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Count slots per band, including empty bands. Slots outside every band still count towards the total."""
    counts = (count.alias(band) for band, count in zip(BANDS, _band_counts().values()))
    return (
        base.groupBy(*keys)
        .agg(F.count("*").alias("all_slots"), *counts)
        .unpivot([*keys, "all_slots"], list(BANDS), "band", "slots")
        .select(
            *keys,
            "band",
            "slots",
            try_divide(100 * col("slots"), "all_slots").alias("share_pct"),
        )
    )


def compute_cumulative_revenue(
    base: DataFrame, keys: Keys = NETWORK_KEYS, order_by: Keys = ("time_step",)
) -> DataFrame:
    """Compute the running total of flat-tariff revenue over the slots of each series."""
    running_total = F.sum("base_revenue").over(cumulative_window(keys, *order_by))
    return base.select(
        *keys, *order_by, "base_revenue", running_total.alias("running_revenue")
    )


def build_insight_lines(base: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Format the key metrics of each series as seven numbered lines of text, using a single aggregation."""
    is_weekend = col("is_weekend") == 1
    metrics_df = (
        with_unit_ratios(base)
        .groupBy(*keys)
        .agg(
            *alias_columns(_headline_aggregates() | _peak_aggregates()),
            _mean_where(~is_weekend, "mean_utilization").alias("weekday_utilization"),
            _mean_where(is_weekend, "mean_utilization").alias("weekend_utilization"),
        )
    )
    lines_df = metrics_df.select(
        *keys, posexplode(array(*_format_report_lines())).alias("place", "line_text")
    )
    return lines_df.select(*keys, (col("place") + 1).alias("line_no"), "line_text")


def _format_report_lines() -> list[Column]:
    def format_line(template: str, *values: Column) -> Column:
        return format_string(
            template, *(coalesce(value, lit("n/a")) for value in values)
        )

    def format_count(column: str) -> Column:
        return col(column).cast("string")

    def format_decimal(column: str, decimals: int, suffix: str = "") -> Column:
        return format_fixed_point(col(column), decimals, suffix)

    def format_percent(column: str) -> Column:
        return format_fixed_point(100 * col(column), 1, "%")

    peak_hours_text = nullif(
        array_join(col("peak_hours").cast("array<string>"), ", "), lit("")
    )
    return [
        format_line("Peak hours: %s", peak_hours_text),
        format_line(
            "Peak share: %s of slots, %s of sessions",
            format_decimal("peak_slot_pct", 1, "%"),
            format_decimal("peak_session_pct", 1, "%"),
        ),
        format_line(
            "Sessions: %s total, %s per slot, %s kWh each",
            format_count("total_sessions"),
            format_decimal("mean_sessions", 1),
            format_decimal("mean_kwh_per_session", 2),
        ),
        format_line(
            "Revenue: %s total, %s per slot, %s per session",
            format_decimal("total_revenue", 0),
            format_decimal("mean_revenue", 2),
            format_decimal("mean_revenue_per_session", 2),
        ),
        format_line(
            "Utilization: mean %s, std %s, range %s to %s",
            *(
                format_percent(f"utilization_{statistic}")
                for statistic in ("mean", "std", "min", "max")
            ),
        ),
        format_line(
            "Bands: discount %s, neutral %s, surge %s",
            *(format_count(f"{band}_slots") for band in BANDS),
        ),
        format_line(
            "Periods: peak %s, off-peak %s, weekday %s, weekend %s",
            *(
                format_percent(f"{period}_utilization")
                for period in ("peak", "offpeak", "weekday", "weekend")
            ),
        ),
    ]
