"""Audit a rebuilt base table against the stored version before replacing it.

A write can succeed and still contain bad data: a truncated export, a missing zone table, or occupancy
in a different unit. Such errors are specific to one network operator, so each network gets its own
verdict and one bad delivery does not block the others.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    nullif,
    struct,
    try_divide,
    when,
)

from chargetide.columns import NETWORK_KEYS, SLOT_KEYS
from chargetide.functions.numeric import finite_or_null, zero_if_null
from chargetide.settings import DEFAULTS, Settings

NEW = "new"
UNCHANGED = "unchanged"
REVISED = "revised"
HELD = "held"

# Distributed floating-point sums vary slightly between runs, which should not count as a change.
_RELATIVE_TOLERANCE = 1e-9


def audit(
    stored_df: DataFrame, rebuilt_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return change metrics, a ``verdict`` and any ``reason`` for a hold, for each network in either table.

    A slot is lost if it was removed or its utilization became null. ``utilization_shift`` is the mean absolute
    change over slots with a utilization in both tables, or null if there are none. A network is held if it loses
    more than ``max_lost_share`` of its slots or sessions, or shifts by more than ``max_utilization_shift``.
    Only columns present in both tables are compared. ``time_step`` is excluded because adding a slot renumbers the rest.
    """
    join_keys = [*NETWORK_KEYS, *SLOT_KEYS]
    measures = [
        name
        for name in rebuilt_df.columns
        if name in stored_df.columns and name not in (*join_keys, "time_step")
    ]
    old, new = col("old"), col("new")
    old_utilization, new_utilization = (
        finite_or_null(side["mean_utilization"]) for side in (old, new)
    )
    has_changed = reduce(
        operator.or_, (_values_differ(old[name], new[name]) for name in measures)
    )
    joined_df = stored_df.select(*join_keys, struct(*measures).alias("old")).join(
        rebuilt_df.select(*join_keys, struct(*measures).alias("new")), join_keys, "full"
    )
    network_stats_df = joined_df.groupBy(*NETWORK_KEYS).agg(
        count(old).alias("slots_before"),
        count_if(old.isNull()).alias("slots_added"),
        count_if(
            new.isNull() | (old_utilization.isNotNull() & new_utilization.isNull())
        ).alias("slots_lost"),
        count_if(old.isNotNull() & new.isNotNull() & has_changed).alias(
            "slots_changed"
        ),
        zero_if_null(F.sum(old["sessions_count"]))
        .cast("long")
        .alias("sessions_before"),
        zero_if_null(F.sum(new["sessions_count"])).cast("long").alias("sessions_after"),
        F.round(avg(F.abs(new_utilization - old_utilization)), 9).alias(
            "utilization_shift"
        ),
    )
    sessions_lost = col("sessions_before") - col("sessions_after")
    violations = {
        "lost_slots": try_divide("slots_lost", "slots_before")
        > settings.max_lost_share,
        "lost_sessions": try_divide(sessions_lost, "sessions_before")
        > settings.max_lost_share,
        "utilization_shift": col("utilization_shift") > settings.max_utilization_shift,
    }
    reason = nullif(
        concat_ws(
            ", ", *(when(condition, name) for name, condition in violations.items())
        ),
        lit(""),
    )
    verdict = (
        when(reason.isNotNull(), HELD)
        .when(col("slots_before") == 0, NEW)
        .when(greatest("slots_added", "slots_lost", "slots_changed") > 0, REVISED)
        .otherwise(UNCHANGED)
    )
    return network_stats_df.withColumns({"verdict": verdict, "reason": reason})


def filter_accepted_networks(verdicts_df: DataFrame) -> DataFrame:
    """Return the keys of networks that passed the audit and are new or revised."""
    return verdicts_df.filter(col("verdict").isin(NEW, REVISED)).select(*NETWORK_KEYS)


def revise(
    stored_df: DataFrame, rebuilt_df: DataFrame, networks_df: DataFrame
) -> DataFrame:
    """Replace all stored rows of the given networks with their rebuilt rows, and keep the other networks' stored rows.

    The result has the rebuilt table's columns. Any missing from the stored table are filled with 0, as unknown loads are.
    """
    aligned_columns = (
        col(name) if name in stored_df.columns else lit(0).alias(name)
        for name in rebuilt_df.columns
    )
    retained_df = stored_df.join(networks_df, list(NETWORK_KEYS), "left_anti").select(
        *aligned_columns
    )
    return rebuilt_df.join(networks_df, list(NETWORK_KEYS), "left_semi").unionByName(
        retained_df
    )


def _values_differ(old: Column, new: Column) -> Column:
    old = finite_or_null(old.cast("double"))
    new = finite_or_null(new.cast("double"))
    exceeds_tolerance = F.abs(new - old) > _RELATIVE_TOLERANCE * greatest(
        F.abs(old), lit(1.0)
    )
    return coalesce(exceeds_tolerance, old.isNull() != new.isNull())
