"""Prefix-filter signatures built from token combinations (based on Wang et al., SIGMOD 2016).

Tokens are sorted by ascending document frequency and grouped into frequency classes. A token in the
rarest class is a signature by itself. In class k, a signature combines k tokens, which is far more
selective. To keep the number of combinations linear in the set size, each class is hash-partitioned
into buckets called lanes, and tokens are only combined within a lane.

A candidate that shares no signature with a set's prefix can match at most k - 1 prefix tokens per
lane, and must miss all the others. The prefix is extended until those misses exceed what the
similarity threshold allows, so two similar sets always share a signature.
"""

import numpy as np

from chargetide.llm.batches import expand_counts, run_starts

# Document frequency thresholds: tokens above the first are indexed in pairs, and above the second in triples.
CLASS_LIMITS = (64, 4096)


def compute_signatures(
    tokens: np.ndarray,
    doc_freqs: np.ndarray,
    set_size: int,
    percent: int,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and, for each, the largest candidate size for which it can be the first match.

    ``tokens`` holds the tokens that also occur in other sets, in the global sort order, and ``doc_freqs`` the number
    of sets containing each. The remaining ``set_size - len(tokens)`` tokens sort first and never match.
    """
    min_overlap = _min_overlap(set_size, percent)
    classes = 1 + np.searchsorted(class_limits, doc_freqs)

    # A pair uses the lane count of its smaller set, so also index each set for slightly smaller sizes.
    min_lanes, max_lanes = (
        _num_lanes(size, percent, len(class_limits)) for size in (min_overlap, set_size)
    )
    lane_counts = {min_lanes} | {
        1 << power for power in range(min_lanes.bit_length(), max_lanes.bit_length())
    }
    combinations = [
        _prefix_combinations(tokens, classes, num_lanes, min_overlap)
        for num_lanes in lane_counts
    ]

    keys, overlaps = map(np.concatenate, zip(*combinations))
    order = np.lexsort((-overlaps, keys))
    best_idx = order[run_starts(keys[order])]
    return keys[best_idx], overlaps[best_idx] * (100 + percent) // percent - set_size


def _min_overlap(set_size: int, percent: int) -> int:
    return -(-set_size * percent // 100)


def _num_lanes(set_size: int, percent: int, num_frequent_classes: int) -> int:
    """Return a power-of-two lane count with a few prefix tokens per lane, or 0 if the set is too small to combine.

    An overlap spread thinly across lanes yields no combination, so the count is capped to avoid false negatives.
    """
    min_overlap = _min_overlap(set_size, percent)
    max_undetected_per_lane = sum(range(num_frequent_classes + 1))
    max_lanes = min(
        (set_size - min_overlap + 1) // 2,
        (min_overlap - 1) // max(max_undetected_per_lane, 1),
    )
    return 1 << max_lanes.bit_length() >> 1


def _prefix_combinations(
    tokens: np.ndarray, classes: np.ndarray, num_lanes: int, min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix's token combinations, each with an upper bound on the overlap at its last token."""
    extra_tokens = classes - 1 if num_lanes else np.zeros_like(classes)
    lane_ids = extra_tokens * num_lanes + (tokens % max(num_lanes, 1)).astype(np.int64)
    lane_order = np.argsort(lane_ids, kind="stable")
    _, rank_in_lane = expand_counts(np.bincount(lane_ids))
    sorted_positions = np.argsort(lane_order)

    ends_signature = rank_in_lane[sorted_positions] >= extra_tokens
    max_overlaps = len(tokens) - (np.cumsum(ends_signature) - ends_signature)
    last_idx = np.flatnonzero(ends_signature & (max_overlaps >= min_overlap))

    keys = tokens[last_idx]
    overlaps = max_overlaps[last_idx]
    positions = sorted_positions[last_idx]
    remaining = extra_tokens[last_idx]
    while remaining.any():
        parent_idx, offsets = expand_counts(
            np.where(remaining > 0, rank_in_lane[positions], 1)
        )
        is_incomplete = remaining[parent_idx] > 0
        positions = positions[parent_idx] - (offsets + 1) * is_incomplete
        keys = keys[parent_idx] + tokens[lane_order[positions]] * is_incomplete
        overlaps = overlaps[parent_idx]
        remaining = remaining[parent_idx] - is_incomplete
    return keys, overlaps
