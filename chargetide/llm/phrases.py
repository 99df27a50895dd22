"""Lempel-Ziv (LZ78) parsing: each phrase is the shortest next byte sequence that is not yet in the dictionary.

Parsing a single text is sequential, but it can be vectorized across texts, with one array operation advancing all.
The longest few texts in a batch would leave little to vectorize, so they are parsed individually, with the same result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chargetide.llm.batches import MIB, slice_by_bytes
from chargetide.llm.words import concat_utf8, hash_spans

_BYTES_PER_BATCH = 8 * MIB
_MIN_TEXTS_TO_VECTORIZE = 96
_PHRASES_PER_BATCH = 1 << 16
# Knuth's multiplicative hash constant for 32-bit integers.
_HASH_MULTIPLIER = 2_654_435_761


def iter_phrase_hashes(
    contents: pa.Array, capacity: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the phrases of an array of binary values as (row indices, phrase hashes), in chunks of bounded size.

    A dictionary is reset whenever it reaches ``capacity`` phrases.
    """
    for batch_slice in slice_by_bytes(contents, _BYTES_PER_BATCH):
        sizes = pc.binary_length(contents[batch_slice]).to_numpy()
        is_long = sizes > min(
            np.sort(np.append(sizes, 0))[-_MIN_TEXTS_TO_VECTORIZE:][0], capacity
        )
        for row_idx in batch_slice.start + np.flatnonzero(is_long):
            for phrases in iter_phrase_dictionaries(
                contents[row_idx].as_py(), capacity
            ):
                lengths = np.fromiter(map(len, phrases), np.int64, len(phrases))
                yield np.full(len(phrases), row_idx), hash_spans(
                    b"".join(phrases), lengths.cumsum() - lengths, lengths
                )

        short_rows = batch_slice.start + np.flatnonzero(~is_long)
        content, text_bounds = concat_utf8(contents.take(short_rows))
        phrase_bounds = _find_phrase_bounds_vectorized(
            np.frombuffer(content, np.uint8), text_bounds
        )
        for offset in range(0, len(phrase_bounds) - 1, _PHRASES_PER_BATCH):
            chunk = phrase_bounds[offset:][: _PHRASES_PER_BATCH + 1]
            text_idx = np.searchsorted(text_bounds, chunk, "right") - 1
            # The span between a text's last phrase and the start of the next text is not a phrase.
            is_phrase = text_idx[1:] == text_idx[:-1]
            yield short_rows[text_idx[1:][is_phrase]], hash_spans(
                content, chunk[:-1][is_phrase], np.diff(chunk)[is_phrase]
            )


def iter_phrase_dictionaries(content: bytes, capacity: int) -> Iterator[set[bytes]]:
    """Parse one text, yielding each phrase dictionary when it reaches ``capacity``, then the final partial one."""
    phrases, start = set(), 0
    for end in range(1, len(content) + 1):
        if (phrase := content[start:end]) not in phrases:
            phrases.add(phrase)
            start = end
            if len(phrases) == capacity:
                yield phrases
                phrases = set()
    yield phrases


def _find_phrase_bounds_vectorized(
    content: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    """Return the text boundaries and all phrase end offsets. Each text must be followed by one padding byte.

    Each text has its own hash table with more slots than the text has bytes. A key combines a phrase's last byte
    with the slot of its prefix phrase. Collisions are resolved by linear probing, with one probe per iteration.
    """
    is_boundary = np.zeros(len(content) + 1, bool)
    sizes = np.diff(text_bounds) - 1
    pos, end, n_slots = (
        text_bounds[:-1].copy(),
        text_bounds[1:] - 1,
        1 << np.frexp(sizes)[1].astype(np.int64),
    )
    tables, table_offset, slot_mask = (
        np.zeros(n_slots.sum(), np.int32),
        n_slots.cumsum() - n_slots,
        n_slots - 1,
    )
    key = 256 + content[pos].astype(np.int64)
    slot = key * _HASH_MULTIPLIER >> 24 & slot_mask
    while len(pos):
        if not (is_active := pos < end).all():
            pos, end, table_offset, slot_mask, key, slot = (
                arr[is_active] for arr in (pos, end, table_offset, slot_mask, key, slot)
            )
        entry_idx = table_offset + slot
        stored_key = tables[entry_idx]
        is_new = stored_key == 0
        tables[entry_idx], is_boundary[1:][pos] = stored_key + key * is_new, is_new
        should_advance = is_new | (stored_key == key)
        pos += should_advance
        key = np.where(
            should_advance, ((slot + 1) * ~is_new + 1 << 8) + content[pos], key
        )
        slot = (
            np.where(should_advance, key * _HASH_MULTIPLIER >> 24, slot + 1) & slot_mask
        )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)
