"""Exact maximum inner product search over sharded ball trees.

Each vector is assigned to the region of its nearest centroid, and each region is stored as one or more shards,
each a tree from :mod:`chargetide.llm.ball_trees`. A small index holds one bounding ball per region. A query is
searched in three rounds: its top-ranked shard, the rest of its top-ranked regions, and all remaining regions.
Each round uses the k-th best score so far to prune regions whose upper bound cannot improve the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from chargetide.frames import deal_out, empty
from chargetide.llm import ball_trees
from chargetide.llm.ball_trees import (
    BALL_SCHEMA,
    MATCH_SCHEMA,
    NO_SCORE,
    SCORE_LIMIT,
    to_padded_matrix,
)
from chargetide.llm.batches import Batches, expand_counts, map_batches
from chargetide.llm.tables import hash_sample, skew_aware_join
from chargetide.sources.storage import Materializer, materialize, scratch

MAX_REGIONS = 1024

_VECTORS_PER_REGION = 256
# A region larger than this multiple of the average is split across shards, even if it would fit in one.
_REGION_SKEW_FACTOR = 2
_NUM_PROBE_REGIONS = 8
_SEARCH_ROUNDS = 3
_PROBES_PER_BATCH = 8192
# Every double of this magnitude or greater is an integer.
_MAX_EXACT_INTEGER = 2.0**53


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)`` so that scores are exact. Non-finite results become null.

    The integers are stored as doubles, which represent them exactly at any magnitude.
    """

    def floor_if_finite(x: Column) -> Column:
        return when(F.abs(x) < _MAX_EXACT_INTEGER, floor(x).cast("double")).when(
            F.abs(x) < math.inf, x
        )

    return transform(
        transform(embedding, lambda x: x.cast("double") * scale), floor_if_finite
    )


def top_inner_products(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int = 10,
    numbers_per_shard: int = 2_000_000,
    products: Accumulator | None = None,
) -> DataFrame:
    """Return the ``k`` vectors with the highest inner product for each query, excluding the one with the query's id.

    Both inputs have ``vec_id`` and an integer-valued ``vector``, and both may be of any size: each shard, each query
    block and the sample used to fit the centroids holds at most about ``numbers_per_shard`` components. This limit
    does not affect the result, which has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. A query with
    fewer than ``k`` candidates gets fewer rows. ``products`` accumulates the number of inner products computed.

    Ties are broken by the smaller id. Rows with a null or non-finite id, vector or component are dropped. Vectors
    may have any length; only a returned score that overflows a long raises an error. Shorter vectors are
    zero-padded, so an empty vector scores 0. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("Expected k >= 1")
    spark = vectors_df.sparkSession
    top_k_df = _rank_top_k(empty(spark, from_arrow_schema(MATCH_SCHEMA)), k)
    with scratch(spark) as store:
        (queries_df, num_queries, query_dim), (vectors_df, num_vectors, dim) = (
            _filter_valid_vectors(df, store) for df in (queries_df, vectors_df)
        )
        if not num_queries or not num_vectors:
            return top_k_df
        dim = max(dim, query_dim, 1)
        shard_capacity = max(numbers_per_shard // dim, 1)
        region_index, trees_df = _build_index(
            vectors_df, num_vectors, dim, shard_capacity, store
        )
        probe_regions = region_index.promising_regions(col("vector")).alias("regions")
        queries_df = store(
            queries_df.select(col("vec_id").alias("query_id"), "vector", probe_regions)
        )

        def search_shard(tree: pa.Table, query_block: pa.Table) -> pa.Table:
            if not len(query_block):
                return MATCH_SCHEMA.empty_table()
            searcher = ball_trees.BallTreeSearch(tree, query_block, k, dim)
            matches = searcher.matches()
            if products is not None:
                products.add(searcher.products)
            return matches

        for search_round in range(_SEARCH_ROUNDS):
            round_queries_df = queries_df.join(
                top_k_df.where(col("rank") == k).drop("rank"), "query_id", "left"
            )
            probe_schema = to_arrow_schema(
                round_queries_df.drop("regions").schema.toNullable()
            ).append(pa.field("shard", pa.int64()))
            probes_df = store(
                map_batches(
                    round_queries_df,
                    partial(region_index.visits, wave=search_round),
                    probe_schema,
                )
            )
            matches_df = _cogroup_trees_with_queries(
                trees_df, probes_df, shard_capacity, store
            ).applyInArrow(search_shard, from_arrow_schema(MATCH_SCHEMA))
            top_k_df = store(
                _rank_top_k(top_k_df.drop("rank").unionByName(matches_df), k)
            )
        if overflow_row := top_k_df.where(F.abs("score") == SCORE_LIMIT).first():
            raise OverflowError(
                f"The score of {overflow_row.query_id} and {overflow_row.vec_id} does not fit a long"
            )
        return materialize(top_k_df)


@dataclass(frozen=True)
class _RegionIndex:
    """Bounding ball, minimum vector id and shard count of each region. Shard ids are contiguous within a region."""

    centres: np.ndarray
    radii: np.ndarray
    least_ids: np.ndarray
    shards: np.ndarray

    def promising_regions(self, vector: Column) -> Column:
        """Return the regions whose centroids score highest for a query, in descending score order."""

        @arrow_udf("array<long>")
        def rank_regions(vectors: pa.Array) -> pa.Array:
            order = np.argsort(
                -(to_padded_matrix(vectors, self.centres.shape[1]) @ self.centres.T),
                axis=1,
            )
            return pa.array(list(order[:, :_NUM_PROBE_REGIONS]), pa.list_(pa.int64()))

        return rank_regions(vector)

    def visits(self, batches: Batches, wave: int) -> Iterator[list]:
        """Replicate each query for every shard in this search round that could still improve its top k."""
        for queries in batches:
            probe_regions = (
                queries["regions"].flatten().to_numpy().reshape(len(queries), -1)
            )
            upper_bounds = ball_trees.score_upper_bounds(
                to_padded_matrix(queries["vector"], self.centres.shape[1]),
                self.centres,
                self.radii,
            )
            kth_best = (
                queries[name].fill_null(NO_SCORE).to_numpy()[:, None]
                for name in ("score", "vec_id")
            )
            is_probe_region = np.zeros(upper_bounds.shape, bool)
            np.put_along_axis(
                is_probe_region,
                probe_regions[:, :1] if wave == 0 else probe_regions,
                True,
                axis=1,
            )
            is_in_round = (
                ~is_probe_region if wave == _SEARCH_ROUNDS - 1 else is_probe_region
            )
            query_indices, region_indices = np.nonzero(
                is_in_round
                & ball_trees.can_improve_top_k(upper_bounds, self.least_ids, *kth_best)
            )

            num_searched = (region_indices == probe_regions[query_indices, 0]) * min(
                wave, 1
            )
            first_shards = (np.cumsum(self.shards) - self.shards)[
                region_indices
            ] + num_searched
            shard_counts = (
                np.ones_like(region_indices)
                if wave == 0
                else self.shards[region_indices] - num_searched
            )
            for chunk in np.array_split(
                np.arange(len(query_indices)),
                shard_counts.sum() // _PROBES_PER_BATCH + 1,
            ):
                pair_indices, shard_offsets = expand_counts(shard_counts[chunk])
                yield [
                    *queries.drop_columns("regions")
                    .take(query_indices[chunk][pair_indices])
                    .columns,
                    first_shards[chunk][pair_indices] + shard_offsets,
                ]


def _filter_valid_vectors(
    df: DataFrame, store: Materializer
) -> tuple[DataFrame, int, int]:
    """Return the valid rows deduplicated by id, their count and their maximum vector length."""
    is_floating = df.schema["vector"].dataType.elementType.typeName() in (
        "float",
        "double",
    )
    vector = col("vector").cast("array<double>" if is_floating else "array<long>")
    valid_df = df.where(
        isnotnull("vec_id")
        & forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    )
    deduplicated_df = store(
        valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
            F.max(vector).alias("vector")
        )
    )
    num_vectors, dim = deduplicated_df.agg(
        count("*"), F.max(array_size("vector"))
    ).first()
    return deduplicated_df, num_vectors, dim or 0


def _build_index(
    vectors_df: DataFrame,
    num_vectors: int,
    dim: int,
    shard_capacity: int,
    store: Materializer,
) -> tuple[_RegionIndex, DataFrame]:
    """Build the index of non-empty regions and a ball tree for each shard."""
    num_regions = min(
        max(
            num_vectors // _VECTORS_PER_REGION,
            vectors_df.sparkSession.sparkContext.defaultParallelism,
        ),
        MAX_REGIONS,
    )
    sample = hash_sample(vectors_df, "vec_id", shard_capacity).toArrow()
    centroids = _fit_centroids(
        to_padded_matrix(sample["vector"], dim).astype(float), num_regions
    )

    @arrow_udf("region long, distance double")
    def find_nearest_centroid(vectors: pa.Array) -> pa.Array:
        points = to_padded_matrix(vectors, dim)
        region = (np.square(centroids).sum(axis=1) - 2 * (points @ centroids.T)).argmin(
            axis=1
        )
        distance = np.linalg.norm(points - centroids[region], axis=1)
        return pa.StructArray.from_arrays([region, distance], ["region", "distance"])

    assigned_df = store(
        vectors_df.withColumn("place", find_nearest_centroid("vector")).select(
            "vec_id", "vector", "place.*"
        )
    )
    num_shards = ceil(
        count("*")
        / min(shard_capacity, _REGION_SKEW_FACTOR * num_vectors / len(centroids))
    ).alias("shards")
    region_stats = (
        assigned_df.groupBy("region")
        .agg(F.max("distance"), F.min("vec_id"), num_shards)
        .toArrow()
        .sort_by("region")
    )
    region_ids, *stat_arrays = (column.to_numpy() for column in region_stats.columns)
    region_index = _RegionIndex(centroids[region_ids], *stat_arrays)

    shard_ranges = {
        "region": region_ids,
        "first": np.cumsum(region_index.shards) - region_index.shards,
        "shards": region_index.shards,
    }
    with_ranges_df = assigned_df.join(
        broadcast(vectors_df.sparkSession.createDataFrame(pa.table(shard_ranges))),
        "region",
    )
    shard_id = (col("first") + pmod(xxhash64("vec_id"), "shards")).alias("shard")
    shard_groups = deal_out(
        with_ranges_df.select(shard_id, "vec_id", "vector"), ["shard"]
    ).groupBy("shard")
    return region_index, store(
        shard_groups.applyInArrow(
            lambda table: ball_trees.build_tree(table, dim),
            from_arrow_schema(BALL_SCHEMA),
        )
    )


def _fit_centroids(points: np.ndarray, wanted: int) -> np.ndarray:
    """Run bisecting k-means: split the highest-inertia cluster until there are ``wanted`` or all have zero inertia."""
    clusters = [(points.var(axis=0).sum() * len(points), points)]
    while len(clusters) < wanted and clusters[-1][0] > 0:
        _, cluster_to_split = clusters.pop()
        clusters += [
            (
                cluster_to_split[indices].var(axis=0).sum() * len(indices),
                cluster_to_split[indices],
            )
            for indices in ball_trees.split(cluster_to_split)
        ]
        clusters.sort(key=lambda cluster: cluster[0])
    return np.array([members.mean(axis=0) for _, members in clusters])


def _cogroup_trees_with_queries(
    trees_df: DataFrame, probes_df: DataFrame, block_size: int, store: Materializer
) -> PandasCogroupedOps:
    """Cogroup each probed shard's tree with each block of the queries routed to it."""
    num_blocks = col("blocks")
    shard_loads_df = probes_df.groupBy("shard").agg(
        count("*").alias("weight"), ceil(count("*") / block_size).alias("blocks")
    )
    shard_loads_df = store(shard_loads_df)
    salted_probes_df = skew_aware_join(probes_df, shard_loads_df, ["shard"]).withColumn(
        "block", pmod(xxhash64("query_id"), num_blocks)
    )
    replicated_trees_df = trees_df.join(shard_loads_df, "shard").withColumn(
        "block", explode(sequence(lit(0).cast("long"), num_blocks - 1))
    )
    left_df, right_df = (
        deal_out(df.drop("weight", "blocks"), ["shard", "block"])
        for df in (replicated_trees_df, salted_probes_df)
    )
    return left_df.groupBy("shard", "block").cogroup(right_df.groupBy("shard", "block"))


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
