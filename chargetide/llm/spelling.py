"""Text quality scoring with a hashed byte trigram model trained on labelled examples.

The count tables have a fixed size, regardless of the number of examples or writing systems.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from chargetide.llm.batches import Batches, map_batches, slice_by_bytes
from chargetide.llm.words import concat_utf8

_SLOT_BITS = 19
_NUM_BIGRAMS = 1 << 16
# Knuth's multiplicative hashing constant for 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2_654_435_761)

# Smoothing: treat each context as if it had also been followed by this many randomly drawn bytes.
_PSEUDO_COUNT = 4
# Fraction of bytes that follow no spelling pattern even in good text, such as names, numbers and code.
_NOISE_FRACTION = 0.05

_GOOD_TRIGRAMS, _BAD_TRIGRAMS, _GOOD_PAIRS = _TABLES = range(3)
_COUNTS_SCHEMA = pa.schema(
    [("table", pa.int32()), ("slot", pa.int32()), ("count", pa.int64())]
)


class SpellingModel(NamedTuple):
    """Hashed trigram counts for good and bad examples, and byte bigram counts for good examples."""

    good: np.ndarray
    bad: np.ndarray
    pairs: np.ndarray


def train_spelling_model(examples_df: DataFrame) -> SpellingModel:
    """Count byte n-grams over the full text of each example (``text``, boolean ``good``), lowercasing ASCII letters.

    Rows with a null text or label are ignored, duplicates are counted each time, and empty input gives a neutral model.
    """
    partial_counts_df = map_batches(
        examples_df.select("text", "good").dropna(), _count_ngrams, _COUNTS_SCHEMA
    )
    table, slot, count = (
        column.to_numpy()
        for column in partial_counts_df.groupBy("table", "slot").sum("count").toArrow()
    )
    counts = np.zeros((len(_TABLES), 1 << _SLOT_BITS), np.float32)
    counts[table, slot] = count
    return SpellingModel(
        counts[_GOOD_TRIGRAMS],
        counts[_BAD_TRIGRAMS],
        counts[_GOOD_PAIRS, :_NUM_BIGRAMS],
    )


def score_spelling(text: Column, model: SpellingModel) -> Column:
    """Return a struct of two log-likelihood ratios computed over the full text.

    ``contrast`` compares good with bad examples, averaged per byte. ``fluency`` compares the trigram model of
    the good examples with their unigram byte distribution. It is strongly negative for gibberish, even if none
    was labelled, and near 0 for a writing system that is absent from the good examples.
    """
    good_counts, bad_counts, bigram_counts = model
    byte_counts = bigram_counts.reshape(256, 256).sum(axis=0) + 1
    inverse_byte_freq = byte_counts.sum() / byte_counts
    good_prior = (good_counts.sum() + 1) / (good_counts.sum() + bad_counts.sum() + 2)
    log_ratios = np.log(
        (good_counts / good_prior + _PSEUDO_COUNT)
        / (bad_counts / max(1 - good_prior, 1e-6) + _PSEUDO_COUNT)
    )

    @arrow_udf("contrast float, fluency double")
    def score_texts(texts: pa.Array) -> pa.Array:
        contrast = np.zeros(len(texts), np.float32)
        fluency = np.zeros(len(texts))
        for row_slice in slice_by_bytes(texts):
            trigrams, starts = _extract_trigrams(texts[row_slice])
            slots = _slots(trigrams)
            context_counts = bigram_counts[trigrams >> 8]
            likelihood_ratio = (
                np.minimum(good_counts[slots], context_counts)
                * inverse_byte_freq[trigrams & 0xFF]
                + _PSEUDO_COUNT
            ) / (context_counts + _PSEUDO_COUNT)
            fluency[row_slice] = np.add.reduceat(
                np.log(_NOISE_FRACTION + (1 - _NOISE_FRACTION) * likelihood_ratio),
                starts,
                dtype=float,
            )
            contrast[row_slice] = np.add.reduceat(
                log_ratios[slots], starts, dtype=float
            ) / np.diff(starts, append=len(slots))
        return pa.StructArray.from_arrays([contrast, fluency], ["contrast", "fluency"])

    return score_texts(text)


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram ending at each byte of the space-padded texts, and the start offset of each text."""
    content, offsets = concat_utf8(texts, before=b" ")
    byte_values = np.frombuffer(b"  " + content.lower(), np.uint8).astype(np.uint32)
    trigrams = byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]
    # Reset each text's first trigram so that it does not depend on the preceding text.
    trigrams[offsets[:-1]] = 0
    return trigrams, offsets[:-1]


def _slots(trigrams: np.ndarray) -> np.ndarray:
    return (trigrams * _HASH_MULTIPLIER >> 32 - _SLOT_BITS).astype(np.intp)


def _count_ngrams(batches: Batches) -> Iterator[list]:
    counts = np.zeros((len(_TABLES), 1 << _SLOT_BITS), np.int64)
    for examples in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        trigrams, starts = _extract_trigrams(examples["text"])
        is_good = np.repeat(
            examples["good"].to_pylist(), np.diff(starts, append=len(trigrams))
        )
        slots_by_table = (
            _slots(trigrams[is_good]),
            _slots(trigrams[~is_good]),
            trigrams[is_good] >> 8,
        )
        for table, slots in zip(counts, slots_by_table):
            table += np.bincount(slots, minlength=len(table))
    table, slot = np.nonzero(counts)
    yield [table.astype(np.int32), slot.astype(np.int32), counts[table, slot]]
