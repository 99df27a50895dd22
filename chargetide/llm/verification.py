"""Verify pairs of shingle sets with a bitmap filter (Sandes et al., Information Systems 2020), then an exact check.

Each shingle toggles one bit of its set's bitmap, so the Hamming distance of two bitmaps is a lower bound on the
size of the sets' symmetric difference. This prunes all but the nearly similar pairs, with no false negatives. A
bitmap uses 2 to 4 bits per shingle instead of 64. Widths are powers of two, so a wider bitmap can be XOR-folded
to match a narrower one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import SparkSession

from chargetide.llm.shingles import unpack_arrays

_MIN_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class Effort:
    """Counts of the pairs a join ``screened`` by bitmap and ``verified`` exactly. Re-executed tasks count again."""

    screened: Accumulator
    verified: Accumulator

    @classmethod
    def of(cls, spark: SparkSession) -> "Effort":
        """Create both accumulators, initialized to zero."""
        return cls(spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0))


def build_bitmaps(shingles: pa.Array, sizes: pa.Array) -> pa.Array:
    """Build each set's bitmap from its size and the shingles it shares with other sets."""

    def build_bitmap(packed: bytes, size: int) -> bytes:
        num_bits = max(1 << (_MIN_BITS_PER_SHINGLE * size - 1).bit_length(), 64)
        bit_positions = (np.frombuffer(packed, np.uint64) >> 32).astype(
            np.intp
        ) % num_bits
        return np.packbits(np.bincount(bit_positions, minlength=num_bits) & 1).tobytes()

    return pa.array(
        map(build_bitmap, shingles.to_pylist(), sizes.to_pylist()), pa.binary()
    )


@dataclass(frozen=True)
class JaccardVerifier:
    """Finds the pairs with a Jaccard similarity of at least ``percent``."""

    percent: int
    effort: Effort

    def screen(self, left: pa.Table, right: pa.Table, wanted: np.ndarray) -> np.ndarray:
        """Prune the pair mask ``wanted`` using each side's ``size``, ``lone`` (unshared shingle count) and ``bitmap``."""
        self.effort.screened.add(int(wanted.sum()))
        (left_sizes, left_unshared, left_bitmaps), (
            right_sizes,
            right_unshared,
            right_bitmaps,
        ) = map(_unpack_sketches, (left, right))
        # Largest symmetric difference a similar pair can have, counting only shingles that occur in multiple sets.
        max_distance = (
            (100 - self.percent)
            * np.add.outer(left_sizes, right_sizes)
            // (100 + self.percent)
        )
        max_distance -= np.add.outer(left_unshared, right_unshared)
        is_candidate = wanted & (
            np.abs(
                np.subtract.outer(
                    left_sizes - left_unshared, right_sizes - right_unshared
                )
            )
            <= max_distance
        )
        widths = np.minimum.outer(
            *(
                [len(bitmap) for bitmap in bitmaps]
                for bitmaps in (left_bitmaps, right_bitmaps)
            )
        )
        for width in np.flatnonzero(np.bincount(widths[is_candidate])):
            width_mask = is_candidate & (widths == width)
            rows, columns = np.flatnonzero(width_mask.any(axis=1)), np.flatnonzero(
                width_mask.any(axis=0)
            )
            right_folded, pair_indices = np.array(
                [_xor_fold(right_bitmaps[j], width) for j in columns]
            ), np.ix_(rows, columns)
            hamming_distances = np.array(
                [
                    np.bitwise_count(
                        right_folded ^ _xor_fold(left_bitmaps[i], width)
                    ).sum(axis=1)
                    for i in rows
                ]
            )
            is_candidate[pair_indices] &= (
                hamming_distances <= max_distance[pair_indices]
            )
        return is_candidate

    def links(
        self, texts: pa.Table, pair_mask: np.ndarray, groups: np.ndarray
    ) -> Iterator[tuple]:
        """Verify candidate pairs by ``size`` and ``shingles``, yielding each text's index, matches and similarities.

        Pairs with the same label in ``groups`` are skipped. The caller may merge groups during iteration.
        """
        if not pair_mask.any():
            return
        (shingles, text_indices), sizes = (
            unpack_arrays(texts["shingles"], np.uint64),
            texts["size"].to_numpy(),
        )
        encoded = pa.array(shingles).dictionary_encode()
        shingle_sets = np.split(
            encoded.indices.to_numpy().astype(np.intp),
            np.searchsorted(text_indices, range(1, len(texts))),
        )
        in_current_set = np.zeros(len(encoded.dictionary), bool)
        for i in np.flatnonzero(pair_mask.any(axis=1)):
            if not len(
                candidates := np.flatnonzero(pair_mask[i] & (groups != groups[i]))
            ):
                continue
            self.effort.verified.add(len(candidates))
            in_current_set[shingle_sets[i]] = True
            intersection_sizes = np.array(
                [np.count_nonzero(in_current_set[shingle_sets[j]]) for j in candidates]
            )
            in_current_set[shingle_sets[i]] = False
            union_sizes = sizes[i] + sizes[candidates] - intersection_sizes
            is_similar = 100 * intersection_sizes >= self.percent * union_sizes
            yield i, candidates[is_similar], (intersection_sizes / union_sizes)[
                is_similar
            ]

    def connect(
        self, texts: pa.Table, pair_mask: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        """Merge the connected components linked by verified pairs and return the updated ``roots``."""
        roots = roots.copy()
        for i, matches, _ in self.links(texts, pair_mask, roots):
            roots_to_merge = roots[[i, *matches]]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return roots


def _unpack_sketches(
    texts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    bitmaps = [
        np.frombuffer(bitmap, np.uint64) for bitmap in texts["bitmap"].to_pylist()
    ]
    return texts["size"].to_numpy(), texts["lone"].to_numpy(), bitmaps


def _xor_fold(bitmap: np.ndarray, width: int) -> np.ndarray:
    return (
        bitmap
        if len(bitmap) == width
        else np.bitwise_xor.reduce(bitmap.reshape(-1, width))
    )
