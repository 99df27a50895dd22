"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, SIGIR 2011).

Queries are processed in lockstep, so each pivoting round is vectorized across all of them.
"""

import numpy as np

from chargetide.llm.batches import distinct, expand_counts, run_starts

_BLOCK_SIZE = 16
_FILTER_SLOTS_PER_TERM = 16


class BlockMaxIndex:
    """Inverted index from 64-bit terms to integer entry ids, with a positive integer impact score per posting."""

    def __init__(
        self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray
    ) -> None:
        self.terms, list_ids = np.unique(terms, return_inverse=True)
        # Terminate each posting list with a zero-impact sentinel whose entry id is out of range.
        self.end = int(entries.max(initial=0)) + 1
        sentinel_keys = np.arange(len(self.terms)) * (self.end + 1) + self.end
        posting_keys = np.concatenate(
            [list_ids * (self.end + 1) + entries, sentinel_keys]
        )
        order = np.argsort(posting_keys)
        self.places = posting_keys[order]
        self.impacts = np.pad(impacts.astype(np.int64), (0, len(sentinel_keys)))[order]

        list_ids, self.entries = np.divmod(self.places, self.end + 1)
        self.list_starts = run_starts(list_ids)
        self.list_max = np.maximum.reduceat(self.impacts, self.list_starts)
        _, offset_in_list = expand_counts(np.bincount(list_ids))
        is_block_start = (offset_in_list % _BLOCK_SIZE == 0) | (
            self.entries == self.end
        )
        self.block_of = np.cumsum(is_block_start, dtype=np.int32) - 1
        self.block_max = np.maximum.reduceat(
            self.impacts, np.flatnonzero(is_block_start)
        )
        self.block_last = np.maximum.reduceat(
            self.entries, np.flatnonzero(is_block_start)
        )

        self.filter_shift = (
            64 - (_FILTER_SLOTS_PER_TERM * len(self.terms) + 1).bit_length()
        )
        self.filter = np.zeros(1 << (64 - self.filter_shift), bool)
        self.filter[self.terms >> self.filter_shift] = True

    def find_lists(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``terms`` of the terms found in the index, and their posting list ids."""
        candidates = np.flatnonzero(
            self.filter[(terms >> self.filter_shift).view(np.int64)]
        )
        list_ids = np.minimum(
            np.searchsorted(self.terms, terms[candidates]), len(self.terms) - 1
        )
        is_indexed = self.terms[list_ids] == terms[candidates]
        return candidates[is_indexed], list_ids[is_indexed]

    def retrieve(
        self, queries: np.ndarray, list_ids: np.ndarray, threshold: int
    ) -> list[tuple[int, int, int]]:
        """Return every (query, entry, score) that reaches a positive threshold, given (query, posting list) pairs."""
        stride, results = len(self.terms) + 1, []
        query_ids, list_ids = np.divmod(distinct(queries * stride + list_ids), stride)
        cursors = self.list_starts[list_ids]
        while len(query_ids):
            order = np.argsort(
                query_ids * (self.end + 1) + self.entries[cursors], kind="stable"
            )
            query_ids = query_ids[order]
            list_ids = list_ids[order]
            cursors = cursors[order]
            query_starts = run_starts(query_ids)
            current_entries = self.entries[cursors]
            query_indices, _ = expand_counts(
                np.diff(query_starts, append=len(query_ids))
            )

            # The pivot is the first entry at which the cumulative upper bound of the lists reaches the threshold.
            upper_bounds = np.cumsum(self.list_max[list_ids])
            upper_bounds -= (
                upper_bounds[query_starts] - self.list_max[list_ids[query_starts]]
            )[query_indices]
            pivots = np.minimum.reduceat(
                np.where(upper_bounds >= threshold, current_entries, self.end),
                query_starts,
            )
            has_pivot = pivots[query_indices] < self.end
            to_advance = np.flatnonzero(
                has_pivot & (current_entries <= pivots[query_indices])
            )
            advanced_queries = query_indices[to_advance]
            advanced_cursors = self._seek(
                list_ids[to_advance], pivots[query_indices[to_advance]]
            )

            # Score the pivot only if the sum of its block maxima also reaches the threshold.
            block_ids = self.block_of[advanced_cursors]
            passes_block_max = (
                np.bincount(
                    advanced_queries, self.block_max[block_ids], len(query_starts)
                )
                >= threshold
            )
            should_score = passes_block_max[advanced_queries] & (
                self.entries[advanced_cursors] == pivots[advanced_queries]
            )
            scores = np.bincount(
                advanced_queries[should_score],
                self.impacts[advanced_cursors[should_score]],
                len(query_starts),
            ).astype(np.int64)
            hits = np.flatnonzero(scores >= threshold)
            results += zip(
                query_ids[query_starts[hits]].tolist(),
                pivots[hits].tolist(),
                scores[hits].tolist(),
            )

            # Otherwise skip ahead: no entry can qualify until one of those blocks ends or another list's cursor is reached.
            skip_to = np.minimum.reduceat(
                np.where(
                    current_entries > pivots[query_indices], current_entries, self.end
                ),
                query_starts,
            )
            np.minimum.at(skip_to, advanced_queries, self.block_last[block_ids] + 1)
            cursors[to_advance] = self._seek(
                list_ids[to_advance],
                np.where(passes_block_max, pivots + 1, skip_to)[advanced_queries],
            )
            is_active = has_pivot & (self.entries[cursors] < self.end)
            query_ids = query_ids[is_active]
            list_ids = list_ids[is_active]
            cursors = cursors[is_active]
        return results

    def _seek(self, list_ids: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Return the position of each list's first posting at or after the given entry."""
        return np.searchsorted(self.places, list_ids * (self.end + 1) + entries)
