"""Histogram-based regression trees: feature binning, per-block histograms and split finding."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_BINS = 64

# A tree is an array of nodes in level order. Rows whose feature bin is at most `last_bin` go to node `left`,
# and the rest to node `left + 1`. Leaves have `left == NONE`. `value` is the mean residual of the node's rows.
NODE_DTYPE = np.dtype(
    {
        "names": ["feature", "last_bin", "left", "gain", "rows", "value"],
        "formats": ["i4"] * 3 + ["f8"] * 3,
    }
)
NONE = -1

# (block ID, bin indices with shape (features, rows), residuals)
Block = tuple[int, np.ndarray, np.ndarray]
BLOCK_SCHEMA = "number bigint, bins binary, residuals binary"

# (tree, weight) pairs.
Forest = list[tuple[np.ndarray, float]]

# Multiples of this step sum exactly, so ties between splits never depend on the order in which blocks are merged.
_QUANTIZATION_STEP = 2.0**-28
_MIN_SPLIT_GAIN = 1e-15
# Keeps a float's sign, exponent and about three significant digits, capping cardinality at about a million values.
_HIGH_BITS_MASK = 0xFFFFF000


def coarse_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count rows per feature and value, with values truncated to their most significant bits."""
    for batch in batches:
        for feature, column in enumerate(_to_feature_columns(batch["inputs"])):
            values, counts = np.unique(
                column.view(np.uint32) & _HIGH_BITS_MASK, return_counts=True
            )
            features = np.full(len(counts), feature, np.int32)
            yield pa.record_batch(
                {"feature": features, "value": values.view(np.float32), "rows": counts}
            )


def binned(
    batches: Iterable[pa.RecordBatch], edges: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin a partition's ``inputs`` and serialize them with its ``label`` as one block, identified by ``number``."""
    if batches := list(batches):
        bins = np.hstack([_bin_features(batch["inputs"], edges) for batch in batches])
        labels = np.concatenate(
            [batch["label"].to_numpy() for batch in batches], dtype=float
        )
        yield _pack_block(batches[0]["number"][0].as_py(), bins, labels)


def unpacked(stored: Iterable) -> Block:
    """Deserialize a block from the values of its stored row."""
    block_id, bins, residuals = stored
    residuals = np.frombuffer(residuals)
    return (
        block_id,
        np.frombuffer(bins, np.uint8).reshape(-1, len(residuals)),
        residuals,
    )


def advanced(
    batches: Iterable[pa.RecordBatch], forest: Forest
) -> Iterator[pa.RecordBatch]:
    """Update the residuals of serialized blocks with :func:`less_predictions`."""
    for batch in batches:
        for row in batch.to_pylist():
            yield _pack_block(*less_predictions(unpacked(row.values()), forest))


def make_leaves(*totals: np.ndarray) -> np.ndarray:
    """Create a leaf for each (row count, residual sum) pair."""
    return np.array(
        [
            (NONE, NONE, NONE, NONE, count, total / max(count, 1))
            for count, total in totals
        ],
        NODE_DTYPE,
    )


def split(
    tree: np.ndarray, node: int, histogram: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Split a leaf to minimize its squared error. Return the tree unchanged if no split reaches the minimum gain."""
    left = histogram[:, features].cumsum(axis=2)
    right = left[:, :, -1:] - left
    with np.errstate(all="ignore"):
        weights = left[0] * right[0] / (left[0] + right[0]) ** 2
        gains = np.nan_to_num(weights * (left[1] / left[0] - right[1] / right[0]) ** 2)
    best_idx, last_bin = np.unravel_index(gains.argmax(), gains.shape)
    if gains[best_idx, last_bin] < _MIN_SPLIT_GAIN:
        return tree
    new_tree = np.concatenate(
        [tree, make_leaves(left[:, best_idx, last_bin], right[:, best_idx, last_bin])]
    )
    new_tree[["feature", "last_bin", "left", "gain"]][node] = (
        features[best_idx],
        last_bin,
        len(tree),
        gains.max(),
    )
    return new_tree


def histograms(
    blocks: Iterable[Block], wanted: list[tuple], sampling: float
) -> Iterator[np.ndarray]:
    """Aggregate row counts and residual sums by node, feature and bin for each (tree, seed, nodes) request, in order."""
    total = None
    for block in blocks:
        block_histograms = np.concatenate(
            [_build_histograms(block, *request, sampling) for request in wanted]
        )
        total = block_histograms if total is None else total + block_histograms
    if total is not None:
        yield total


def less_predictions(block: Block, forest: Forest) -> Block:
    """Return the block with the forest's weighted predictions subtracted from its residuals."""
    block_id, bins, residuals = block
    residuals = residuals.copy()
    for tree, weight in forest:
        residuals -= (weight * tree["value"]).take(_find_leaves(tree, bins))
    return block_id, bins, residuals


def predictions(
    inputs: pa.ListArray, forest: Forest, edges: list[np.ndarray]
) -> pa.Array:
    """Return the forest's weighted prediction for each feature array."""
    _, _, residuals = less_predictions(
        (0, _bin_features(inputs, edges), np.zeros(len(inputs))), forest
    )
    return pa.array(0 - residuals)


def _to_feature_columns(inputs: pa.ListArray) -> np.ndarray:
    return inputs.flatten().to_numpy().reshape(len(inputs), -1).T


def _bin_features(inputs: pa.ListArray, edges: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            bin_edges.searchsorted(column)
            for bin_edges, column in zip(edges, _to_feature_columns(inputs))
        ],
        np.uint8,
    )


def _pack_block(
    block_id: int, bins: np.ndarray, residuals: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "number": [block_id],
            "bins": [bins.tobytes()],
            "residuals": [residuals.tobytes()],
        }
    )


def _build_histograms(
    block: Block, tree: np.ndarray, seed: list[int], nodes: list[int], sampling: float
) -> np.ndarray:
    block_id, bins, residuals = block
    is_sampled = (
        np.random.default_rng([*seed, block_id]).random(len(residuals), np.float32)
        < sampling
    )
    leaf_ids = _find_leaves(tree, bins)
    in_requested_node = np.zeros_like(is_sampled)
    for node in nodes:
        in_requested_node |= leaf_ids == node
    rows = np.flatnonzero(is_sampled & in_requested_node)
    offsets = np.zeros(len(tree), np.intp)
    offsets[nodes] = NUM_BINS * np.arange(len(nodes))
    # Pack each row's count (real part) and residual (imaginary part) together to accumulate both in one pass.
    row_offsets = offsets.take(leaf_ids.take(rows))
    weights = np.ones(len(rows), complex)
    weights.imag, sums = residuals.take(rows), np.zeros(
        (len(bins), len(nodes) * NUM_BINS), complex
    )
    for feature_sums, column in zip(sums, bins):
        np.add.at(feature_sums, row_offsets + column.take(rows), weights)
    stats = np.array(
        [sums.real, np.rint(sums.imag / _QUANTIZATION_STEP) * _QUANTIZATION_STEP]
    )
    return stats.reshape(2, len(bins), len(nodes), NUM_BINS).transpose(2, 0, 1, 3)


def _find_leaves(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the leaf index of each row."""
    node_ids = np.zeros(bins.shape[1], np.min_scalar_type(len(tree)))
    for node, (feature, last_bin, left, *_) in enumerate(tree.tolist()):
        if left != NONE:
            child_offset = (bins[feature] > last_bin).view(
                np.uint8
            ) + node_ids.dtype.type(left - node)
            node_ids += (node_ids == node).view(np.uint8) * child_offset
    return node_ids
