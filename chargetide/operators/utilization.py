"""Aggregate zone readings into per-series utilization and load metrics by tick, hour and slot.

Utilization is averaged in three stages, so that ticks are weighted equally within an hour and
hours equally within a slot. Load metrics are carried through those stages as partial aggregates
(sums and counts), so one pass over the readings yields all zone columns of the analytical base.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    floor,
    get,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    shiftleft,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from chargetide.columns import MEASURE_COLUMNS, NETWORK_KEYS, SLOT_KEYS, Keys
from chargetide.frames import alias_columns
from chargetide.functions import packs
from chargetide.functions.clock import local_slot_columns
from chargetide.operators.readings import ROLLING_WINDOW_READINGS, ZoneFeed, with_ratios
from chargetide.operators.skew import (
    Plan,
    route_by_group_size,
    interpolate_ranked_values,
    compute_distributed_quantile,
)
from chargetide.session import batches_by_rows
from chargetide.sources.storage import materialize

# Utilization per tick is a weighted average of the mean and a high quantile across zones.
BUSY_QUANTILE = 0.9
MEAN_WEIGHT = 0.4
P90_WEIGHT = 0.6

VOLUME_COLUMNS = ("total_volume", "rolling_3h_volume")
OCCUPANCY_COLUMNS = (
    "queue_length_proxy",
    "occupancy_density",
    "capacity",
    "fast_count",
    "cbd",
    "dynamic_pricing",
)
LOAD_COLUMNS = (*VOLUME_COLUMNS, *OCCUPANCY_COLUMNS)


class _LoadMetric(NamedTuple):
    """SQL for a load metric: a (partial, merge) expression pair per intermediate column, and the final expression."""

    totals: dict[str, tuple[str, str]]
    result: str


def _mean_metric(name: str) -> _LoadMetric:
    totals = {
        f"{name}_{agg}": (f"{agg}({name})", f"sum({name}_{agg})")
        for agg in ("sum", "count")
    }
    return _LoadMetric(totals, f"try_divide({name}_sum, {name}_count)")


def _min_zone_id_metric(name: str) -> _LoadMetric:
    not_null_filter = f"FILTER (WHERE {name} IS NOT NULL)"
    totals = {
        f"{name}_zone": (f"min(zone_id) {not_null_filter}", f"min({name}_zone)"),
        name: (
            f"min_by({name}, zone_id) {not_null_filter}",
            f"min_by({name}, {name}_zone)",
        ),
    }
    return _LoadMetric(totals, name)


_LOAD_METRICS = {
    "total_volume": _LoadMetric(
        {"volume_sum": ("sum(volume)", "sum(volume_sum)")}, "coalesce(volume_sum, 0)"
    ),
    "rolling_3h_volume": _mean_metric("rolling_3h_volume"),
    "queue_length_proxy": _mean_metric("queue_length_proxy"),
    "occupancy_density": _mean_metric("occupancy_density"),
    "capacity": _mean_metric("capacity"),
    "fast_count": _mean_metric("fast_count"),
    "cbd": _min_zone_id_metric("cbd"),
    "dynamic_pricing": _min_zone_id_metric("dynamic_pricing"),
}


def blend_utilization() -> Column:
    """Return the weighted average of the ``zone_mean`` and ``zone_p90`` columns."""
    return (MEAN_WEIGHT * col("zone_mean") + P90_WEIGHT * col("zone_p90")).alias(
        "utilization"
    )


def aggregate_by_tick(
    features: DataFrame,
    keys: Keys = NETWORK_KEYS,
    crowded: Column | None = None,
    load: Keys = (),
) -> DataFrame:
    """Compute blended utilization per series and tick, which reflects busy zones but is robust to a single outlier.

    The quantile is exact. ``crowded`` flags skewed series or ticks that have too many zones for one task.
    The result includes partial aggregates for any ``load`` columns.
    """
    rank_plan, histogram_plan = (
        partial(plan, keys=keys, load=load)
        for plan in (_aggregate_ticks_by_rank, _aggregate_ticks_by_histogram)
    )
    return route_by_group_size(features, crowded, rank_plan, histogram_plan).select(
        "*", blend_utilization()
    )


def _aggregate_ticks_by_rank(features: DataFrame, keys: Keys, load: Keys) -> DataFrame:
    """Aggregate each tick by ranking its zones. Ranks and simple aggregates support codegen and can spill to disk."""
    rank_window = Window.partitionBy("tick", *keys).orderBy(
        asc_nulls_last("utilization")
    )
    zone_count = count("utilization").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = features.withColumns(
        {
            "rank": row_number().over(rank_window),
            "wanted": (zone_count - 1) * BUSY_QUANTILE,
        }
    )
    return ranked.groupBy(*keys, "tick").agg(
        count("utilization").alias("zones_used"),
        avg("utilization").alias("zone_mean"),
        interpolate_ranked_values(
            col("utilization"), col("rank") - floor("wanted"), col("wanted") % 1
        ).alias("zone_p90"),
        *_partial_load_aggs(load),
    )


def _aggregate_ticks_by_histogram(
    features: DataFrame, keys: Keys, load: Keys
) -> DataFrame:
    """Aggregate each tick from a histogram of its utilization values, built in one pass over the readings."""
    tick_keys = [*keys, "tick"]
    histogram = features.groupBy(*tick_keys, "utilization").agg(
        count("utilization").alias("count"), *_partial_load_aggs(load)
    )
    histogram = materialize(histogram)
    totals = histogram.groupBy(*tick_keys).agg(
        F.sum("count").alias("zones_used"),
        try_divide(F.sum(col("utilization") * col("count")), F.sum("count")).alias(
            "zone_mean"
        ),
        *_merge_load_aggs(load),
    )
    return totals.join(
        compute_distributed_quantile(
            histogram, tick_keys, "utilization", BUSY_QUANTILE, "zone_p90"
        ),
        tick_keys,
        "left",
    )


def aggregate_by_hour(
    features: DataFrame,
    keys: Keys = NETWORK_KEYS,
    crowded: Column | None = None,
    load: Keys = (),
    deal: Plan | None = None,
) -> DataFrame:
    """Average :func:`aggregate_by_tick` per calendar hour, with partial aggregates for any ``load`` columns.

    ``features`` must be timestamped. ``crowded`` flags entire series or hours as skewed. ``deal``
    repartitions the remaining rows; see :func:`plan_hourly_shuffle`.
    """
    rank_plan, histogram_plan = (
        partial(plan, hour=(*keys, "hour_start"), load=load)
        for plan in (_aggregate_hours_by_rank, _aggregate_hours_by_histogram)
    )
    return route_by_group_size(
        features,
        crowded,
        lambda unskewed: rank_plan(deal(unskewed) if deal else unskewed),
        histogram_plan,
    )


def plan_hourly_shuffle(
    partitions: int, has_small_hours: bool, keys: Keys = NETWORK_KEYS
) -> Plan:
    """Return a plan that repartitions by tick, or by hour if hours are small, which saves the hourly mean a shuffle."""
    partition_keys = (
        (*keys, "hour_start") if has_small_hours else ("tick", *keys, "hour_start")
    )
    return lambda features: with_ratios(
        features.repartition(partitions, *partition_keys)
    )


def _aggregate_hours_by_rank(features: DataFrame, hour: Keys, load: Keys) -> DataFrame:
    """Aggregate readings directly into hours by keeping each tick's utilization only on its quantile row."""
    # Spark sorts fastest when the leading key distinguishes the groups. This key also preserves tick order within an hour.
    keyed = features.withColumn(
        "sort_key", shiftleft(xxhash64(*hour), 32).bitwiseXOR(col("tick"))
    )
    rank_window = Window.partitionBy("sort_key", "tick", *hour).orderBy(
        asc_nulls_last("utilization")
    )
    tick_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    utilization = col("utilization")
    quantile_pos = col("wanted")
    rank = col("rank")
    load_exprs = {
        alias: exprs
        for name in load
        for alias, exprs in _LOAD_METRICS[name].totals.items()
    }
    # Sum per tick first to limit floating-point error.
    tick_sums = {
        alias: expr(partial_sql).over(tick_window)
        for alias, (partial_sql, _) in load_exprs.items()
        if alias.endswith("_sum")
    }
    ranked = keyed.withColumns(
        {
            "rank": row_number().over(rank_window),
            "wanted": (count(utilization).over(tick_window) - 1) * BUSY_QUANTILE,
            "zone_mean": avg(utilization).over(tick_window),
            "upper": lead(utilization).over(rank_window),
            **tick_sums,
        }
    ).withColumn(
        "zone_p90",
        utilization
        + (coalesce("upper", utilization) - utilization)
        * (quantile_pos - floor(quantile_pos)),
    )
    first_row_sums = {alias: when(rank == 1, col(alias)) for alias in tick_sums}
    ticks = ranked.withColumns(
        {
            "utilization": when(rank == floor(quantile_pos) + 1, blend_utilization()),
            **first_row_sums,
        }
    )
    load_aggs = (
        expr(merge_sql if alias in tick_sums else partial_sql).alias(alias)
        for alias, (partial_sql, merge_sql) in load_exprs.items()
    )
    return ticks.groupBy(*hour).agg(*_hourly_mean_aggs(), *load_aggs)


def _aggregate_hours_by_histogram(
    features: DataFrame, hour: Keys, load: Keys
) -> DataFrame:
    ticks = _aggregate_ticks_by_histogram(features, hour, load).select(
        "*", blend_utilization()
    )
    return ticks.groupBy(*hour).agg(*_hourly_mean_aggs(), *_merge_load_aggs(load))


def _hourly_mean_aggs() -> list[Column]:
    return [
        count("utilization").alias("ticks_used"),
        avg("utilization").alias("utilization"),
    ]


def by_slot(
    hours: DataFrame, keys: Keys = NETWORK_KEYS, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Average hourly utilization per slot, rounded to nine decimals to keep threshold comparisons stable."""
    slots = hours.groupBy(*keys, *alias_columns(local_slot_columns("hour_start")))
    mean = F.round(avg("utilization"), 9)
    return slots.agg(
        count("utilization").alias("hours_used"),
        mean.alias("mean_utilization"),
        *extra_aggs,
    )


def hourly_utilization(
    feed: ZoneFeed, keys: Keys = NETWORK_KEYS, load: Keys = ()
) -> DataFrame:
    """Compute blended utilization per series and calendar hour. Unknown ticks and empty hours produce no rows."""
    if feed.suits_packs(keys):
        return _aggregate_packed_hours(feed, keys, load)
    shuffle_plan = plan_hourly_shuffle(
        feed.partitions(), feed.has_small_hours(keys), keys
    )
    return aggregate_by_hour(
        feed.timed_features(), keys, feed.crowded_series(keys), load, shuffle_plan
    )


def _aggregate_packed_hours(feed: ZoneFeed, keys: Keys, load: Keys) -> DataFrame:
    """Aggregate packed readings per hour.

    A network that fits in one task is fully aggregated there. For the others, only utilization
    values and partial aggregates are shuffled by tick.
    """
    hour_keys = (*keys, "hour_start")
    hours = (
        feed.timed_features()
        .groupBy(*hour_keys)
        .agg(*_hourly_mean_aggs(), *_partial_load_aggs(load))
    )
    tick_columns = {
        "moment": lit(None).cast("long"),
        "utilizations": lit(None).cast("array<double>"),
    }
    schema = hours.withColumns(tick_columns).schema.toNullable()
    blend_params = (BUSY_QUANTILE, MEAN_WEIGHT, P90_WEIGHT)
    aggregate_fn = partial(
        packs.series_totals,
        keys=keys,
        rolling=ROLLING_WINDOW_READINGS,
        blend=blend_params,
    )
    with batches_by_rows(feed.deliveries.sparkSession):
        preaggregated = materialize(
            feed.fold_packs(
                aggregate_fn, schema, keys, MEASURE_COLUMNS if load else ["occupancy"]
            )
        )

    ticks = (
        preaggregated.filter(isnotnull("moment"))
        .repartition(feed.partitions(), "moment", *hour_keys)
        .groupBy("moment", *hour_keys)
        .agg(
            sort_array(flatten(collect_list("utilizations"))).alias("ranked"),
            *_merge_load_aggs(load),
        )
    )
    sorted_values = col("ranked")
    zone_count = size("ranked")
    quantile_pos = (zone_count - 1) * BUSY_QUANTILE
    lower, upper = (
        get(sorted_values, floor(quantile_pos).cast("int") + offset)
        for offset in (0, 1)
    )
    zone_p90 = lower + (coalesce(upper, lower) - lower) * (
        quantile_pos - floor(quantile_pos)
    )
    blended = ticks.withColumns(
        {"zone_mean": _array_mean(sorted_values), "zone_p90": zone_p90}
    ).select("*", blend_utilization())
    sorted_ticks = sort_array(
        collect_list(when(isnotnull("utilization"), struct("moment", "utilization")))
    )
    merged_hours = blended.groupBy(*hour_keys).agg(
        sorted_ticks["utilization"].alias("ticks"), *_merge_load_aggs(load)
    )
    mean_columns = {
        "ticks_used": size("ticks").cast("long"),
        "utilization": _array_mean(col("ticks")),
    }
    single_task_hours = preaggregated.filter(isnull("moment")).select(*hours.columns)
    return single_task_hours.unionByName(
        merged_hours.withColumns(mean_columns).select(*hours.columns)
    )


def _array_mean(values: Column) -> Column:
    """Return the mean of an array, summed in array order so that rounding does not depend on task order."""
    return try_divide(aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values))


def build_load_profile(
    features: DataFrame, columns: Keys = LOAD_COLUMNS, keys: Keys = NETWORK_KEYS
) -> DataFrame:
    """Aggregate the requested volume, queue, density, capacity and flag ``columns`` per slot, over all zones and weeks.

    ``total_volume`` is a sum, so weekdays that occur more often in the data have more weight. Each
    flag comes from the lowest ``zone_id`` with a non-null value.
    """
    slots = features.groupBy(
        *keys, *alias_columns(local_slot_columns("hour_start"))
    ).agg(*_partial_load_aggs(columns))
    return slots.select(*keys, *SLOT_KEYS, *finalize_load_columns(columns))


def hourly_totals(feed: ZoneFeed, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Compute :func:`hourly_utilization` with all partial load aggregates, as input to :func:`build_zone_profile`."""
    return hourly_utilization(feed, keys, LOAD_COLUMNS)


def build_zone_profile(hours: DataFrame, keys: Keys = NETWORK_KEYS) -> DataFrame:
    """Compute ``mean_utilization`` and the :func:`build_load_profile` columns per slot from :func:`hourly_totals`."""
    return by_slot(hours, keys, _merge_load_aggs()).select(
        *keys, *SLOT_KEYS, "mean_utilization", *finalize_load_columns()
    )


def _partial_load_aggs(columns: Keys = LOAD_COLUMNS) -> list[Column]:
    return [
        expr(f"{partial_sql} AS {alias}")
        for name in columns
        for alias, (partial_sql, _) in _LOAD_METRICS[name].totals.items()
    ]


def _merge_load_aggs(columns: Keys = LOAD_COLUMNS) -> list[Column]:
    return [
        expr(f"{merge_sql} AS {alias}")
        for name in columns
        for alias, (_, merge_sql) in _LOAD_METRICS[name].totals.items()
    ]


def finalize_load_columns(columns: Keys = LOAD_COLUMNS) -> list[Column]:
    """Return expressions that compute the final load columns from their partial aggregates."""
    return [expr(f"{_LOAD_METRICS[name].result} AS {name}") for name in columns]
