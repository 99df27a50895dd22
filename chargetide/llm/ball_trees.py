"""Branch-and-bound maximum inner product search over ball trees (Ram and Gray, KDD 2012).

The score of any vector in a ball with centre ``c`` and radius ``r`` is at most ``dot(q, c) + norm(q) * r``. Each query
visits the child with the higher bound first and prunes every ball that cannot beat its current k-th result.
"""

import numpy as np
import pyarrow as pa

from chargetide.llm.batches import expand_counts

# Scores are exact up to SCORE_LIMIT and saturate there. NO_SCORE marks a missing result and sorts below any score.
SCORE_LIMIT = np.iinfo(np.int64).max
NO_SCORE = -SCORE_LIMIT - 1

# Balls are numbered from 0 in preorder, so a ball's first child directly follows it. Only leaves store ids and points.
BALL_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("shard", "ball", "second_child", "least_id")]
    + [("radius", pa.float64()), ("dtype", pa.string())]
    + [(name, pa.binary()) for name in ("centre", "ids", "points")]
)
MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)

_LEAF_SIZE = 64
_REFINEMENTS = 6
# Force even splits from this depth on, so that outliers cannot degenerate the tree into a chain.
_MAX_UNBALANCED_DEPTH = 48
_EXACT_DOUBLE_RANGE = 2.0**52
_LONG_RANGE = 9e18
# Relative margin added to each bound, well above the floating-point rounding error of its terms.
_ROUNDING_MARGIN = 1e-9


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector, preserving the dtype."""
    vectors = pa.chunked_array(vectors).combine_chunks()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), components.dtype)
    matrix[expand_counts(vectors.value_lengths().to_numpy())] = components
    return matrix


def score_upper_bounds(
    queries: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """For each query and ball, return an upper bound on the score of any vector in the ball."""
    radii = radii + _ROUNDING_MARGIN * (radii + np.linalg.norm(centres, axis=1))
    bounds = np.floor(
        queries @ centres.T + np.outer(np.linalg.norm(queries, axis=1), radii)
    )
    fits_int64 = np.abs(bounds) < _LONG_RANGE
    return np.where(
        fits_int64, np.where(fits_int64, bounds, 0).astype(np.int64), SCORE_LIMIT
    )


def can_improve_top_k(
    bounds: np.ndarray, min_ids: np.ndarray, kth_scores: np.ndarray, kth_ids: np.ndarray
) -> np.ndarray:
    """Return whether a ball could contain a vector that beats the k-th result, with ties going to the lower id."""
    return (bounds > kth_scores) | ((bounds == kth_scores) & (min_ids < kth_ids))


def split(points: np.ndarray, evenly: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Split two or more points into two clusters and return the indices of each.

    Uses 2-means seeded with two distant points. Falls back to a median split if ``evenly`` is set
    or either cluster is empty.
    """
    left_centre = points[np.linalg.norm(points - points.mean(axis=0), axis=1).argmax()]
    right_centre = points[np.linalg.norm(points - left_centre, axis=1).argmax()]
    for _ in range(_REFINEMENTS):
        projections = (points - (left_centre + right_centre) / 2) @ (
            right_centre - left_centre
        )
        is_right = projections > 0
        if evenly or is_right.all() or not is_right.any():
            return tuple(np.array_split(np.argsort(projections, kind="stable"), 2))
        left_centre = points[~is_right].mean(axis=0)
        right_centre = points[is_right].mean(axis=0)
    return np.flatnonzero(~is_right), np.flatnonzero(is_right)


def build_tree(shard: pa.Table, width: int) -> pa.Table:
    """Build the ball tree for one ``shard`` of ``vec_id`` and ``vector`` rows. Identical vectors are split evenly by id."""
    shard, balls = shard.sort_by("vec_id"), []

    def build_subtree(ids: np.ndarray, points: np.ndarray, depth: int) -> int:
        centre = points.mean(axis=0)
        ball = {
            "shard": shard["shard"][0].as_py(),
            "ball": len(balls),
            "least_id": ids.min(),
        }
        balls.append(ball)
        ball.update(
            centre=centre.tobytes(),
            radius=np.linalg.norm(points - centre, axis=1).max(),
        )
        if len(ids) <= _LEAF_SIZE:
            ball.update(
                ids=ids.tobytes(), points=points.tobytes(), dtype=points.dtype.name
            )
        else:
            clusters = split(
                points.astype(float), evenly=depth >= _MAX_UNBALANCED_DEPTH
            )
            _, ball["second_child"] = (
                build_subtree(ids[indices], points[indices], depth + 1)
                for indices in clusters
            )
        return ball["ball"]

    build_subtree(
        shard["vec_id"].to_numpy(), to_padded_matrix(shard["vector"], width), 0
    )
    return pa.Table.from_pylist(balls, BALL_SCHEMA)


class BallTreeSearch:
    """Top-k search of one ball tree for a batch of queries, vectorized across queries that take the same path.

    Each query has a ``query_id`` and a ``vector``, plus the ``score`` and ``vec_id`` of its k-th result so far, if any.
    """

    def __init__(self, balls: pa.Table, queries: pa.Table, k: int, width: int) -> None:
        self.products = 0
        self._balls = balls.sort_by("ball").to_pylist()
        self._query_ids = queries["query_id"].to_numpy()
        self._queries = to_padded_matrix(queries["vector"], width)
        self._scores = np.repeat(
            queries["score"].fill_null(NO_SCORE).to_numpy()[:, None], k, axis=1
        )
        self._ids = np.repeat(
            queries["vec_id"].fill_null(0).to_numpy()[:, None], k, axis=1
        )

    def matches(self) -> pa.Table:
        """Return each query's top matches in this tree, keeping only those that beat its initial k-th result."""
        initial_scores = self._scores.copy()
        initial_ids = self._ids.copy()
        all_queries = np.arange(len(self._queries))
        self._visit(0, all_queries, self._bounds(0, all_queries))
        query_idx, rank = np.nonzero(
            (self._scores != initial_scores) | (self._ids != initial_ids)
        )
        return pa.table(
            [
                self._query_ids[query_idx],
                self._ids[query_idx, rank],
                self._scores[query_idx, rank],
            ],
            MATCH_SCHEMA,
        )

    def _visit(self, ball_idx: int, query_idx: np.ndarray, bounds: np.ndarray) -> None:
        ball = self._balls[ball_idx]
        query_idx = query_idx[
            can_improve_top_k(
                bounds,
                ball["least_id"],
                self._scores[query_idx, -1],
                self._ids[query_idx, -1],
            )
        ]
        if not len(query_idx):
            return
        if ball["ids"] is not None:
            ids = np.frombuffer(ball["ids"], np.int64)
            self._scan(
                ids,
                np.frombuffer(ball["points"], ball["dtype"]).reshape(len(ids), -1),
                query_idx,
            )
            return
        left, right = (
            (child, self._bounds(child, query_idx))
            for child in (ball_idx + 1, ball["second_child"])
        )
        prefers_left = left[1] >= right[1]
        for (child, child_bounds), mask in (
            (left, prefers_left),
            (right, slice(None)),
            (left, ~prefers_left),
        ):
            self._visit(child, query_idx[mask], child_bounds[mask])

    def _bounds(self, ball_idx: int, query_idx: np.ndarray) -> np.ndarray:
        ball = self._balls[ball_idx]
        return score_upper_bounds(
            self._queries[query_idx],
            np.frombuffer(ball["centre"])[None],
            np.array([ball["radius"]]),
        )[:, 0]

    def _scan(self, ids: np.ndarray, points: np.ndarray, query_idx: np.ndarray) -> None:
        scores = _exact_inner_products(self._queries[query_idx], points)
        self.products += scores.size
        candidate_rows = np.flatnonzero(
            (scores >= self._scores[query_idx, -1:]).any(axis=1)
        )
        query_idx = query_idx[candidate_rows]
        k = self._ids.shape[1]

        scores = np.hstack([self._scores[query_idx], scores[candidate_rows]])
        is_self_match = np.pad(
            self._query_ids[query_idx, None] == ids, ((0, 0), (k, 0))
        )
        ids = np.hstack([self._ids[query_idx], np.tile(ids, (len(query_idx), 1))])
        top_k = np.lexsort((ids, ~scores, is_self_match), axis=1)[:, :k]
        self._scores[query_idx], self._ids[query_idx] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)


def _exact_inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute inner products in float64 when that is exact, falling back to arbitrary-precision integers."""
    if (
        np.linalg.norm(queries, axis=1).max() * np.linalg.norm(points, axis=1).max()
        < _EXACT_DOUBLE_RANGE
    ):
        return (queries.astype(float) @ points.astype(float).T).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return (
        (to_python_int(queries) @ to_python_int(points).T)
        .clip(-SCORE_LIMIT, SCORE_LIMIT)
        .astype(np.int64)
    )
