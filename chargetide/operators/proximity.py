"""Geospatial nearest-neighbour search that matches overloaded zones to zones with spare capacity.

Zones are indexed as 3D Cartesian points, so the poles and the antimeridian need no special handling. For each
network and hour, the bounding box of the spare zones is recursively split into cells until each holds only a few.
An overloaded zone visits only the cells that could contain a zone nearer than its best match so far, so it is
paired with few candidates regardless of their density or distance.
Small networks skip the spatial tree: one shuffle partitions them by hour, and all spare zones are compared.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asin,
    col,
    collect_list,
    concat,
    cos,
    count,
    count_distinct,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    radians,
    sin,
    sqrt,
    struct,
    transform,
    when,
)

from chargetide.columns import NETWORK_KEYS, ZONE_KEYS
from chargetide.frames import evaluated_once
from chargetide.functions.tariff import OVERLOADED_THRESHOLD
from chargetide.operators.readings import estimate_sort_partitions
from chargetide.sources.storage import Materializer, materialize, scratch

EARTH_RADIUS_KM = 6371.0

_ZONES_PER_SMALL_NETWORK = 64
_ZONES_PER_LEAF = 32
_SPLITS_PER_AXIS = 4
# Distances are rounded to six decimals, so a zone this much farther away can still win the tie-break on id.
_TIE_TOLERANCE_KM = 1e-5

_AXES = ("x", "y", "z")
_HOUR_KEYS = (*NETWORK_KEYS, "hour_start")
_ZONE_HOUR_KEYS = (*ZONE_KEYS, "hour_start")


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between two structs of ``lon`` and ``lat`` in degrees."""

    def haversine(axis: str) -> Column:
        return F.pow(sin(radians(destination[axis] - origin[axis]) / 2), 2)

    cos_lat_product = cos(radians(origin["lat"])) * cos(radians(destination["lat"]))
    return (
        2
        * EARTH_RADIUS_KM
        * asin(
            sqrt(least(haversine("lat") + cos_lat_product * haversine("lon"), lit(1.0)))
        )
    )


def find_nearest_spare_zones(hours: DataFrame, zones: DataFrame) -> DataFrame:
    """Match each overloaded zone-hour to the nearest zone in its network with spare capacity in that hour.

    There is no distance limit, and ties go to the smaller id. The three result columns are null if the zone
    has no valid coordinates, or if no zone with valid coordinates had spare capacity.
    """
    has_valid_coords = col("lon").between(-180, 180) & col("lat").between(-90, 90)
    locations_df = zones.filter(has_valid_coords).select(
        "zone_id", struct("lon", "lat").alias("place")
    )
    with scratch(hours.sparkSession) as store:
        zone_hours_df = store(
            hours.select(*_ZONE_HOUR_KEYS, "utilization")
            .dropna()
            .join(locations_df, "zone_id", "left")
        )
        zone_counts_df = zone_hours_df.groupBy(*NETWORK_KEYS).agg(
            count_distinct("zone_id").alias("zones")
        )
        large_networks_df = store(
            zone_counts_df.filter(col("zones") > _ZONES_PER_SMALL_NETWORK).select(
                *NETWORK_KEYS
            )
        )
        large_df, small_df = (
            zone_hours_df.join(large_networks_df, list(NETWORK_KEYS), how)
            for how in ("left_semi", "left_anti")
        )
        nearest_df = _search_brute_force(
            small_df.repartition(
                estimate_sort_partitions(hours.sparkSession, zone_hours_df.count()),
                *_HOUR_KEYS,
            )
        )
        return materialize(
            nearest_df
            if large_networks_df.isEmpty()
            else nearest_df.unionByName(_search_spatial_tree(large_df, store))
        )


def _candidate_sort_key(offer: Column) -> Column:
    """Build a struct that orders candidates by rounded distance from ``place``, then by zone id."""
    distance = great_circle_km(col("place"), offer["place"])
    return struct(
        F.round(distance, 6).alias("rounded"),
        offer["zone_id"].alias("spare_zone_id"),
        offer["load"].alias("spare_utilization"),
        distance.alias("distance_km"),
    )


def _search_brute_force(zone_hours_df: DataFrame) -> DataFrame:
    is_overloaded = col("utilization") > OVERLOADED_THRESHOLD
    has_location = isnotnull("place")
    candidate = when(
        ~is_overloaded & has_location,
        struct("zone_id", col("utilization").alias("load"), "place"),
    )
    candidates_df = zone_hours_df.withColumn(
        "offers", collect_list(candidate).over(Window.partitionBy(*_HOUR_KEYS))
    ).filter(is_overloaded)
    nearest_df = candidates_df.withColumn(
        "nearest",
        when(has_location, array_min(transform("offers", _candidate_sort_key))),
    )
    return (
        evaluated_once(nearest_df, "nearest")
        .select(*_ZONE_HOUR_KEYS, "utilization", "nearest.*")
        .drop("rounded")
    )


def _search_spatial_tree(zone_hours_df: DataFrame, store: Materializer) -> DataFrame:
    overloaded_df = zone_hours_df.filter(col("utilization") > OVERLOADED_THRESHOLD)
    # Deduplicate spare zones by location, since only the smallest id can win the tie-break.
    spare_by_location = (
        zone_hours_df.filter(col("utilization") <= OVERLOADED_THRESHOLD)
        .dropna()
        .groupBy(*_HOUR_KEYS, "place")
    )
    spare_df = store(
        spare_by_location.agg(
            F.min("zone_id").alias("zone_id"),
            min_by("utilization", "zone_id").alias("load"),
        )
    )
    grouped_pairs = candidate_pairs(overloaded_df.dropna(), spare_df, store).groupBy(
        *_ZONE_HOUR_KEYS
    )
    nearest_df = grouped_pairs.agg(
        F.min(_candidate_sort_key(col("offer"))).alias("nearest")
    ).select(*_ZONE_HOUR_KEYS, "nearest.*")
    return overloaded_df.join(nearest_df, list(_ZONE_HOUR_KEYS), "left").drop(
        "place", "rounded"
    )


def candidate_pairs(
    searching: DataFrame, spare: DataFrame, store: Materializer
) -> DataFrame:
    """Pair each zone-hour in ``searching`` with every spare zone (``offer``) that may be nearest to its ``place``.

    A ``box`` id is the path of splits from the root of the tree. The root has an empty id and covers the globe.
    """
    root_bounds = {f"least_{axis}": lit(-EARTH_RADIUS_KM) for axis in _AXES} | {
        "width": lit(2 * EARTH_RADIUS_KM)
    }
    candidates_df = spare.select(
        *_HOUR_KEYS, struct("zone_id", "load", "place").alias("offer"), *_to_cartesian()
    )
    to_split_df = candidates_df.withColumns(root_bounds | {"box": lit("")})
    queries_df = searching.select(*_ZONE_HOUR_KEYS, "place", *_to_cartesian())
    frontier_df = queries_df.withColumns({"box": lit(""), "reach": lit(math.inf)})

    is_leaf = col("is_leaf")
    child_box = col("part").alias("box")
    pair_dfs = []
    while not pair_dfs or not frontier_df.isEmpty():
        points_df = store(
            to_split_df.select(*candidates_df.columns, "box", _cell_id().alias("part"))
        )
        cells_df = _compute_bounding_boxes(points_df)
        in_range_df = _prune_by_search_radius(
            frontier_df.join(cells_df, [*_HOUR_KEYS, "box"])
        )
        visited_df = store(
            in_range_df.select(*queries_df.columns, "reach", "part", "is_leaf")
        )
        leaf_pairs_df = visited_df.filter(is_leaf).join(
            points_df.select(*_HOUR_KEYS, "part", "offer"), [*_HOUR_KEYS, "part"]
        )
        pair_dfs.append(leaf_pairs_df.select(*_ZONE_HOUR_KEYS, "place", "offer"))

        frontier_df = visited_df.filter(~is_leaf).select(
            *queries_df.columns, "reach", child_box
        )
        internal_nodes_df = cells_df.filter(~is_leaf).select(
            *_HOUR_KEYS, child_box, *root_bounds
        )
        to_split_df = points_df.select(*candidates_df.columns, child_box).join(
            internal_nodes_df, [*_HOUR_KEYS, "box"]
        )
    return reduce(DataFrame.unionByName, pair_dfs)


def _to_cartesian() -> list[Column]:
    """Convert ``place`` to Earth-centred coordinates in km. Euclidean distance preserves great-circle ordering."""
    lon = radians("place.lon")
    lat = radians("place.lat")
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return [
        (EARTH_RADIUS_KM * component).alias(axis)
        for axis, component in zip(_AXES, unit_vector)
    ]


def _cell_id() -> Column:
    """Return the id of the grid cell that contains a point, prefixed with the id of its parent box."""
    offsets = ((col(axis) - col(f"least_{axis}")) / col("width") for axis in _AXES)
    indices = (
        least(floor(offset * _SPLITS_PER_AXIS), lit(_SPLITS_PER_AXIS - 1))
        for offset in offsets
    )
    return concat("box", *(index.cast("string") for index in indices))


def _compute_bounding_boxes(points_df: DataFrame) -> DataFrame:
    """Compute each cell's tight bounding box and a ``sample`` point. Splitting a tight box always separates some zones."""
    lower_bounds = (F.min(axis).alias(f"least_{axis}") for axis in _AXES)
    upper_bounds = (F.max(axis).alias(f"most_{axis}") for axis in _AXES)
    sample = (min_by(axis, "offer.zone_id").alias(f"sample_{axis}") for axis in _AXES)
    cells_df = points_df.groupBy(*_HOUR_KEYS, "box", "part").agg(
        count("*").alias("zones"), *lower_bounds, *upper_bounds, *sample
    )
    width = greatest(*(col(f"most_{axis}") - col(f"least_{axis}") for axis in _AXES))
    return cells_df.withColumns(
        {"width": width, "is_leaf": (col("zones") <= _ZONES_PER_LEAF) | (width == 0)}
    )


def _prune_by_search_radius(frontier_df: DataFrame) -> DataFrame:
    """Shrink each zone-hour's search radius (``reach``) to the nearest sample, and drop cells entirely outside it."""
    sample_distance = _euclidean_norm(
        [col(axis) - col(f"sample_{axis}") for axis in _AXES]
    )
    cell_distance = _euclidean_norm(
        [
            expr(f"greatest(least_{axis} - {axis}, {axis} - most_{axis}, 0)")
            for axis in _AXES
        ]
    )
    radius = least(
        "reach", F.min(sample_distance).over(Window.partitionBy(*_ZONE_HOUR_KEYS))
    )
    return frontier_df.withColumns({"reach": radius, "gap": cell_distance}).filter(
        col("gap") <= col("reach") + _TIE_TOLERANCE_KM
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return sqrt(sum(component * component for component in components))
