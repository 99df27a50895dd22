"""Vectorized tokenization and 64-bit hashing of words and word n-grams."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from chargetide.llm.batches import expand_counts

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

# LOW_BYTE_MASKS[n] selects the lowest n bytes of a 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

WHITE_SPACE = string.whitespace

_IS_NOT_SPACE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
_IS_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Matches a character from a script written without spaces, or any non-ASCII punctuation or symbol.
_UNSPACED_OR_SYMBOL_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\pL\pM\pN]"
)


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts. The hashes of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def by_text(self) -> list[np.ndarray]:
        """Split the hashes into one array per text."""
        return np.split(self.hashes, self.bounds[1:])[:-1]


def valid_text(column: str) -> Column:
    """Sanitize a text column so Python can always decode it: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def concat_utf8(texts: pa.Array, before: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate texts as UTF-8, each prefixed with ``before`` and followed by a space. Return the bytes and text offsets."""
    parts = (
        pa.scalar(before, pa.large_binary()),
        texts.cast(pa.large_binary()).fill_null(b""),
    )
    delimited = pc.binary_join_element_wise(
        *parts, pa.scalar(b" ", pa.large_binary()), pa.scalar(b"", pa.large_binary())
    )
    _, offsets_buffer, data_buffer = delimited.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return data_buffer[: offsets[-1]].to_pybytes(), offsets


def uint64_windows(content: bytes) -> np.ndarray:
    """Return the eight-byte sliding window at every offset as a little-endian integer, zero-padded at the end."""
    return np.ndarray(len(content), "<u8", content + bytes(8), strides=(1,))


def tokenize_whitespace(texts: pa.Array) -> HashedWords:
    """Split texts on ASCII whitespace and hash the tokens, lowercasing only A to Z."""
    content, offsets = concat_utf8(texts)
    return _hash_words(content.lower(), offsets, _IS_NOT_SPACE)


def tokenize_alphanumeric(
    texts: pa.Array, stem_bytes: tuple[int, ...] = ()
) -> HashedWords:
    """Split texts into lowercase alphanumeric tokens and hash them. In scripts without spaces, each character is a token.

    For each length in ``stem_bytes`` that a token exceeds, its prefix of that length is emitted after it as an extra token.
    """
    content, offsets = concat_utf8(
        pc.utf8_lower(
            pc.replace_substring_regex(texts, _UNSPACED_OR_SYMBOL_PATTERN, r" \1 ")
        )
    )
    return _hash_words(content, offsets, _IS_ALPHANUMERIC, stem_bytes)


def hash_word_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each n-gram of ``width`` consecutive words."""
    num_ngrams = max(len(hashes) - width + 1, 0)
    ngram_hashes = hashes[:num_ngrams]
    for offset in range(1, width):
        ngram_hashes = ngram_hashes * _STEP + hashes[offset : offset + num_ngrams]
    return ngram_hashes


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each window of ``width`` values, at a cost independent of the width. The hashes are only comparable with each other."""
    powers = np.cumprod(np.full(len(values) + 1, _STEP))
    prefix_sums = np.cumsum(np.append(0, values).astype(np.uint64) * powers)
    return (prefix_sums[width:] - prefix_sums[:-width]) * powers[:-width][::-1]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers. It is bijective, so it adds no collisions."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values = (values ^ (values >> 27)) * _SECOND_FACTOR
    return values ^ (values >> 31)


def _hash_words(
    content: bytes,
    offsets: np.ndarray,
    is_word_byte: bytes,
    stem_bytes: tuple[int, ...] = (),
) -> HashedWords:
    """Find and hash the words in concatenated texts. Every text ends in a space, so no word spans two texts."""
    word_boundaries = np.flatnonzero(
        np.diff(np.frombuffer(content.translate(is_word_byte), bool), prepend=False)
    )
    starts = word_boundaries[::2].copy()
    lengths = word_boundaries[1::2] - word_boundaries[::2]
    if stem_bytes:
        word_idx, stem_idx = expand_counts(
            1 + np.searchsorted(sorted(stem_bytes), lengths)
        )
        starts = starts[word_idx]
        lengths = np.where(
            stem_idx, np.array([0, *sorted(stem_bytes)])[stem_idx], lengths[word_idx]
        )
    return HashedWords(
        hash_spans(content, starts, lengths), np.searchsorted(starts, offsets)
    )


def hash_spans(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span of ``content``, reading eight bytes at a time. Spans must be non-empty."""
    blocks = uint64_windows(content)
    hashes = (
        mix_bits(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * _STEP
    )

    long_spans = np.flatnonzero(lengths > 8)
    long_span_idx, block_idx = expand_counts((lengths[long_spans] - 1) // 8)
    span_idx = long_spans[long_span_idx]
    block_offsets = 8 * (block_idx + 1)
    tail_blocks = (
        blocks[starts[span_idx] + block_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - block_offsets, 8)]
    )
    np.add.at(
        hashes,
        span_idx,
        mix_bits(mix_bits(tail_blocks) + block_offsets.view(np.uint64) * _STEP),
    )
    return mix_bits(hashes)
