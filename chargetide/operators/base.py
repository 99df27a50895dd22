"""The analytical base table: one row per series and hour of the week, read by all downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, last, try_divide, when

from chargetide.columns import NETWORK_KEYS, SLOT_KEYS, Keys
from chargetide.frames import position, cumulative_window
from chargetide.functions.numeric import zero_if_null
from chargetide.operators.readings import ZoneFeed
from chargetide.operators.sessions import session_profile, aggregate_by_slot
from chargetide.operators.utilization import (
    LOAD_COLUMNS,
    hourly_totals,
    build_zone_profile,
)
from chargetide.settings import DEFAULTS, Settings

CALENDAR_COLUMNS = ("time_step", *SLOT_KEYS, "is_weekend", "is_peak_hour")
SESSION_COLUMNS = ("sessions_count", "total_kwh", "avg_kwh_per_session", "base_revenue")

# Optional measured queue length. It is not produced here, but pricing prefers it when the column is present.
MEASURED_QUEUE = "peak_queue"


def analytical_base(
    sessions: DataFrame,
    feed: ZoneFeed,
    keys: Keys = NETWORK_KEYS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the base from cleaned sessions and zone readings. Empty ``keys`` aggregate all networks into one series."""
    session_slots = session_profile(aggregate_by_slot(sessions, keys), keys, settings)
    return align_profiles(
        session_slots, build_zone_profile(hourly_totals(feed, keys), keys), keys
    )


def align_profiles(
    session_slots: DataFrame, zone_slots: DataFrame, keys: Keys = NETWORK_KEYS
) -> DataFrame:
    """Inner join the two profiles on slot rather than date, and number the matched slots.

    ``time_step`` is ordered by hour, then day of week: Monday 00h, Tuesday 00h, and so on.
    """
    slots = session_slots.join(zone_slots, [*keys, *SLOT_KEYS]).withColumn(
        "time_step", position(keys, *SLOT_KEYS)
    )
    load_cols = (
        zero_if_null(name).alias(name)
        for name in LOAD_COLUMNS
        if name in zone_slots.columns
    )
    return slots.select(
        *keys, *CALENDAR_COLUMNS, *SESSION_COLUMNS, "mean_utilization", *load_cols
    )


def forward_fill(base: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Forward-fill utilization and, if present, the measured queue. Leading nulls are preserved."""
    window = cumulative_window(keys, "time_step")
    fill_cols = [
        name for name in ("mean_utilization", MEASURED_QUEUE) if name in base.columns
    ]
    filled = {name: last(name, ignorenulls=True).over(window) for name in fill_cols}
    was_filled = isnull("mean_utilization") & filled["mean_utilization"].isNotNull()
    return base.withColumns({**filled, "was_filled": was_filled})


def with_unit_ratios(base: DataFrame) -> DataFrame:
    """Add revenue per kWh (0 unless energy is positive), and revenue and energy per session."""
    has_energy = F.round("total_kwh", 9) > 0
    return base.withColumns(
        {
            "revenue_per_kwh": when(
                has_energy, try_divide("base_revenue", "total_kwh")
            ).otherwise(0.0),
            "revenue_per_session": try_divide("base_revenue", "sessions_count"),
            "kwh_per_session": try_divide("total_kwh", "sessions_count"),
        }
    )


def session_view(base: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Select the keys, calendar columns and session metrics."""
    return base.select(*keys, *CALENDAR_COLUMNS, *SESSION_COLUMNS)


def zone_view(base: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Select the keys, calendar columns and zone reading metrics."""
    available_cols = (
        name for name in (*LOAD_COLUMNS, MEASURED_QUEUE) if name in base.columns
    )
    return base.select(*keys, *CALENDAR_COLUMNS, "mean_utilization", *available_cols)
