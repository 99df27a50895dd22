"""Histogram-based gradient boosting that can grow several trees in each pass over the data.

Rows are shuffled, sorted and binned once, into blocks that store one byte per feature. After that, each tree
level takes one Spark job: every task builds histograms for its blocks, and their sum determines the splits.
Only the smaller child of a split is counted; its sibling's histogram is obtained by subtraction from the parent's.
Each round fits a small forest to the residuals of the previous rounds, subsampling rows and features for every tree.
"""

import json
import math
import operator
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, spark_partition_id

from chargetide.columns import Keys
from chargetide.frames import create_single_row_df
from chargetide.models import trees
from chargetide.settings import Settings
from chargetide.sources.storage import Folder, checkpoint

_ROWS_PER_PARTITION = 100_000
# Residuals are checkpointed after this many trees or rounds. Between checkpoints, they are cached each round.
_TREES_PER_STAGE = 100
_ROUNDS_PER_STAGE = 20
_MAX_HISTOGRAMS_PER_PASS = 32

BoostingRound = tuple[int, float]


class BoostedEnsemble(NamedTuple):
    """A fitted ensemble: the weighted trees, the bin edges they split on, and the number of training rows."""

    forest: trees.Forest
    edges: list[np.ndarray]
    rows: int

    @property
    def is_large(self) -> bool:
        """Whether the training data spanned several blocks. At that size, :meth:`prediction` is faster than MLlib."""
        return self.rows > _ROWS_PER_PARTITION

    def as_model(self, spark: SparkSession) -> GBTRegressionModel:
        """Convert the ensemble to an MLlib model, which can be saved and scores one row at a time."""
        return _to_mllib_model(spark, self.forest, self.edges)

    def prediction(self, features: Column) -> Column:
        """Score a float array column with a vectorized UDF, giving the same predictions as the MLlib model."""
        predict_batch = partial(trees.predictions, forest=self.forest, edges=self.edges)
        return arrow_udf(lambda batch: predict_batch(batch), "double")(features)


def build_round_schedule(settings: Settings) -> list[BoostingRound]:
    """Return the number of trees in each round and the weight applied to their mean prediction.

    The first round has full weight. Each later round is weighted by the fraction of the residual that its
    trees would remove if fitted sequentially with learning rate ``tree_rate``.
    """
    trees_per_round = settings.trees_per_round
    first_size, *later_sizes = (
        min(trees_per_round, settings.trees - num_grown)
        for num_grown in range(0, settings.trees, trees_per_round)
    )
    return [
        (first_size, 1.0),
        *((size, 1 - (1 - settings.tree_rate) ** size) for size in later_sizes),
    ]


def fit_boosted_trees(
    train_df: DataFrame,
    key_columns: Keys,
    settings: Settings,
    schedule: list[BoostingRound],
) -> BoostedEnsemble:
    """Fit boosted trees on all rows to predict ``label`` from ``inputs``, an array of floats.

    ``key_columns`` must uniquely identify each row.
    """
    spark, forest = train_df.sparkSession, []
    num_rows, edges = _compute_bin_edges(train_df)
    # Row sampling depends on seed, block and position, so partition and sort deterministically to keep it reproducible.
    sorted_df = train_df.repartition(
        math.ceil(num_rows / _ROWS_PER_PARTITION), *key_columns
    ).sortWithinPartitions(*key_columns)
    numbered_df = sorted_df.select(
        spark_partition_id().alias("number"), "inputs", "label"
    )
    blocks_df = numbered_df.mapInArrow(
        partial(trees.binned, edges=edges), trees.BLOCK_SCHEMA
    )
    for stage in _group_into_stages(schedule):
        checkpointed_df = checkpoint(blocks_df)
        stage_start = len(forest)
        blocks_rdd = previous_rdd = checkpointed_df.coalesce(
            spark.sparkContext.defaultParallelism
        ).rdd.map(trees.unpacked)
        try:
            for size, weight in stage:
                new_trees = [
                    (tree, weight / size)
                    for tree in _grow_trees(
                        blocks_rdd.cache(), len(forest), size, settings
                    )
                ]
                forest += new_trees
                if previous_rdd is not blocks_rdd:
                    previous_rdd.unpersist()
                previous_rdd, blocks_rdd = blocks_rdd, blocks_rdd.map(
                    partial(trees.less_predictions, forest=new_trees)
                )
        finally:
            previous_rdd.unpersist()
            blocks_rdd.unpersist()
        blocks_df = checkpointed_df.mapInArrow(
            partial(trees.advanced, forest=forest[stage_start:]), trees.BLOCK_SCHEMA
        )
    return BoostedEnsemble(forest, edges, num_rows)


def _group_into_stages(schedule: list[BoostingRound]) -> Iterator[list[BoostingRound]]:
    stage = []
    for round_number, boosting_round in enumerate(schedule, 1):
        stage.append(boosting_round)
        is_full = (
            len(stage) >= _ROUNDS_PER_STAGE
            or sum(size for size, _ in stage) >= _TREES_PER_STAGE
        )
        if round_number == len(schedule) or is_full:
            yield stage
            stage = []


def _compute_bin_edges(train_df: DataFrame) -> tuple[int, list[np.ndarray]]:
    """Return the row count and each feature's approximately equal-frequency bin edges, computed over all rows."""
    partial_counts_df = train_df.select("inputs").mapInArrow(
        trees.coarse_counts, "feature int, value float, rows bigint"
    )
    value_counts = (
        partial_counts_df.groupBy("feature", "value")
        .agg(F.sum("rows"))
        .toArrow()
        .sort_by("value")
    )
    features, all_values, all_counts = (
        column.to_numpy() for column in value_counts.columns
    )
    edges = []
    for feature in np.unique(features):
        values = all_values[features == feature].astype(float)
        counts = all_counts[features == feature]
        split_idx = np.arange(len(values) - 1)
        if len(values) > trees.NUM_BINS:
            # Cap the counts: a very frequent value needs only one bin, leaving the other bins for the remaining values.
            cumulative_counts = np.minimum(
                counts, counts.sum() / trees.NUM_BINS
            ).cumsum()
            split_idx = np.intersect1d(
                split_idx,
                cumulative_counts.searchsorted(
                    cumulative_counts[-1]
                    * np.arange(1, trees.NUM_BINS)
                    / trees.NUM_BINS
                ),
            )
        edges.append((values[split_idx] + values[split_idx + 1]) / 2)
    return int(all_counts[features == 0].sum()), edges


def _grow_trees(
    blocks_rdd: RDD, first: int, size: int, settings: Settings
) -> list[np.ndarray]:
    """Grow ``size`` trees together, numbered from ``first``, with one pass over the blocks per level."""
    seeds = [[first + tree_idx, settings.seed % 2**32] for tree_idx in range(size)]
    rng = np.random.default_rng(seeds[0]).spawn(1)[0]
    new_trees = [trees.make_leaves((0, 0))] * size
    # For each tree, maps the nodes that need a histogram to their sibling and parent histogram (None for the root).
    pending_nodes = {tree_idx: {0: None} for tree_idx in range(size)}
    for _ in range(settings.tree_depth):
        if not pending_nodes:
            break
        histogram_requests = [
            (new_trees[tree_idx], seeds[tree_idx], list(nodes))
            for tree_idx, nodes in pending_nodes.items()
        ]
        build_histograms = partial(
            trees.histograms, wanted=histogram_requests, sampling=settings.tree_sampling
        )
        histograms = iter(_sum_histograms(blocks_rdd.mapPartitions(build_histograms)))
        level_nodes = []
        for tree_idx, nodes in pending_nodes.items():
            for (node, sibling_info), histogram in zip(nodes.items(), histograms):
                level_nodes.append((tree_idx, node, histogram))
                if sibling_info is None:
                    new_trees[tree_idx] = trees.make_leaves(histogram[:, 0].sum(axis=1))
                else:
                    sibling, parent_histogram = sibling_info
                    level_nodes.append(
                        (tree_idx, sibling, parent_histogram - histogram)
                    )
        pending_nodes = {}
        for tree_idx, node, histogram in level_nodes:
            num_features = histogram.shape[1]
            left_child = len(new_trees[tree_idx])
            sampled_features = np.sort(
                rng.permutation(num_features)[
                    : math.ceil(num_features * settings.tree_sampling)
                ]
            )
            new_trees[tree_idx] = trees.split(
                new_trees[tree_idx], node, histogram, sampled_features
            )
            if len(new_trees[tree_idx]) > left_child:
                smaller_child, larger_child = (
                    left_child
                    + new_trees[tree_idx]["rows"][left_child:].argsort(stable=True)
                ).tolist()
                pending_nodes.setdefault(tree_idx, {})[smaller_child] = (
                    larger_child,
                    histogram,
                )
    return new_trees


def _sum_histograms(histograms_rdd: RDD) -> np.ndarray:
    """Sum the per-partition histograms. With many partitions, use ``treeReduce`` to pre-aggregate on the executors."""
    if histograms_rdd.getNumPartitions() > _MAX_HISTOGRAMS_PER_PASS:
        return histograms_rdd.treeReduce(operator.add)
    return histograms_rdd.reduce(operator.add)


def _to_mllib_model(
    spark: SparkSession, forest: trees.Forest, edges: list[np.ndarray]
) -> GBTRegressionModel:
    """Convert the forest to an MLlib model. PySpark has no constructor for this, so write MLlib's save format and load it."""

    def build_metadata(class_name: str, **extra_fields: int) -> str:
        base_fields = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": "boosted_trees",
            "timestamp": 0,
        }
        parameters = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        return json.dumps(
            base_fields | parameters | extra_fields | {"sparkVersion": spark.version}
        )

    nodes = np.concatenate([tree for tree, _ in forest])
    columns = {name: nodes[name].copy() for name in trees.NODE_DTYPE.names} | {
        "tree": np.repeat(np.arange(len(forest)), [len(tree) for tree, _ in forest]),
        "node": np.concatenate([np.arange(len(tree)) for tree, _ in forest]),
        "edge": [
            0.0 if left_child == trees.NONE else edges[feature][split_bin]
            for feature, split_bin, left_child, *_ in nodes.tolist()
        ],
    }
    node_data_df = spark.createDataFrame(pa.table(columns)).selectExpr(
        "int(tree) AS treeID",
        """struct(
            int(node) AS id, value AS prediction, 0d AS impurity,
            array(rows, rows * value, rows * value * value) AS impurityStats, bigint(rows) AS rawCount, gain,
            `left` AS leftChild, if(`left` < 0, `left`, `left` + 1) AS rightChild,
            struct(feature AS featureIndex, array(edge) AS leftCategoriesOrThreshold, -1 AS numCategories) AS split
        ) AS nodeData""",
    )
    trees_metadata = {
        "treeID": np.arange(len(forest), dtype=np.int32),
        "metadata": [build_metadata("DecisionTreeRegressionModel")] * len(forest),
        "weights": [weight for _, weight in forest],
    }
    folder = Folder(spark)
    model_metadata = build_metadata(
        "GBTRegressionModel", numFeatures=len(edges), numTrees=len(forest)
    )
    folder.write_parquet(node_data_df.coalesce(1), "data")
    folder.write_parquet(
        spark.createDataFrame(pa.table(trees_metadata)).coalesce(1), "treesMetadata"
    )
    folder.write_text(create_single_row_df(spark, value=model_metadata), "metadata")
    return GBTRegressionModel.load(folder.root)
