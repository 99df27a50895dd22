"""Build the word shingle set of each distinct text, sorted by document frequency.

Texts are hash-partitioned into batches of a few megabytes. Each batch pre-aggregates its shingle counts
before sending them to the buckets that sum them, so even a shingle found in every text is shuffled only
once per batch. Buckets return totals only for shingles that occur in at least two texts. The rest, which
are the vast majority, cannot contribute to any overlap and only count towards a text's set size.

Shingles are 64-bit hashes, truncated for counting to a bucket id plus 32 more bits. Shingles that
collide after truncation are counted together, which affects only their sort order.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from chargetide.frames import get_shuffle_partitions
from chargetide.llm.batches import MIB, distinct, run_starts, slice_by_bytes
from chargetide.llm.words import tokenize_whitespace, hash_word_ngrams

_BATCH_BYTES = 8 * MIB
_KEY_BITS = 32

# Counts saturate at the uint16 maximum, well above the threshold for the highest shingle frequency class.
_MAX_COUNT = np.iinfo(np.uint16).max

_SHINGLE_COUNTS_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        ("batch", pa.int64()),
        ("keys", pa.binary()),
        ("counts", pa.binary()),
    ]
)
_SHINGLE_SETS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("size", pa.int64()),
        ("shingles", pa.binary()),
        ("counts", pa.binary()),
    ]
)


def find_shared_shingles(
    texts_df: DataFrame, originals: DataFrame, total_bytes: int, width: int
) -> DataFrame:
    """Return each original's set ``size``, the ``shingles`` it shares with others (rarest first) and their ``counts``.

    ``texts_df`` has ``doc_id``, ``digest`` and ``text``; ``originals`` has one representative ``doc_id`` per ``digest``.
    Shingles are packed as uint64 values and counts as uint16 values.
    """
    spark = texts_df.sparkSession
    min_batches = math.ceil(total_bytes / _BATCH_BYTES)
    batch_id = pmod(
        xxhash64("doc_id"), lit(max(min_batches, get_shuffle_partitions(spark)))
    ).alias("batch")
    bucket_bits = math.ceil(
        math.log2(max(min_batches, spark.sparkContext.defaultParallelism))
    )
    shingle_kwargs = {"width": width, "dropped_bits": 64 - _KEY_BITS - bucket_bits}

    # Both passes reuse the same shuffle of the texts, which are half the size of their shingles.
    text_batches = texts_df.select(batch_id, "digest", "text").groupBy("batch")
    batched_originals_df = originals.select(batch_id, "doc_id", "digest")
    batch_counts_df = text_batches.cogroup(
        batched_originals_df.groupBy("batch")
    ).applyInArrow(
        partial(_count_batch_shingles, **shingle_kwargs),
        from_arrow_schema(_SHINGLE_COUNTS_SCHEMA),
    )
    total_counts_df = batch_counts_df.groupBy("bucket").applyInArrow(
        _merge_shingle_counts, from_arrow_schema(_SHINGLE_COUNTS_SCHEMA)
    )
    originals_and_counts_df = batched_originals_df.unionByName(
        total_counts_df, allowMissingColumns=True
    )
    return text_batches.cogroup(originals_and_counts_df.groupBy("batch")).applyInArrow(
        partial(_sort_shingles_by_frequency, **shingle_kwargs),
        from_arrow_schema(_SHINGLE_SETS_SCHEMA),
    )


def unpack_arrays(
    packed: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of packed arrays, returning the values and the source row index of each."""
    lengths = pc.binary_length(packed).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(packed.to_pylist()), dtype), np.repeat(
        np.arange(len(packed)), lengths
    )


def _pack_arrays(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    return [chunk.tobytes() for chunk in np.split(values, starts)[1:]]


def _build_shingle_sets(
    batch: pa.Table, originals: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingles of each original concatenated into one array, and the size of each set."""
    texts = (
        batch["text"]
        .take(pc.index_in(originals["digest"], batch["digest"]))
        .combine_chunks()
    )
    shingle_sets = [
        distinct(hash_word_ngrams(words, min(width, max(len(words), 1))))
        for row_slice in slice_by_bytes(texts)
        for words in tokenize_whitespace(texts[row_slice]).by_text()
    ]
    return np.concatenate(shingle_sets), np.array(
        [len(shingles) for shingles in shingle_sets]
    )


def _count_batch_shingles(
    batch: pa.Table, originals: pa.Table, *, width: int, dropped_bits: int
) -> pa.Table:
    if not len(originals):
        return _SHINGLE_COUNTS_SCHEMA.empty_table()
    shingles, _ = _build_shingle_sets(batch, originals, width)
    keys, counts = np.unique(shingles >> dropped_bits, return_counts=True)
    starts = run_starts(keys >> _KEY_BITS)
    packed = _pack_arrays(keys.astype(np.uint32), starts), _pack_arrays(
        np.minimum(counts, _MAX_COUNT).astype(np.uint16), starts
    )
    return pa.table(
        [
            keys[starts] >> _KEY_BITS,
            pa.repeat(originals["batch"][0], len(starts)),
            *packed,
        ],
        _SHINGLE_COUNTS_SCHEMA,
    )


def _merge_shingle_counts(tallies: pa.Table) -> pa.Table:
    """Replace each batch's partial counts with corpus-wide totals, dropping keys that occur only once."""
    (keys, row_indices), (counts, _) = unpack_arrays(
        tallies["keys"], np.uint32
    ), unpack_arrays(tallies["counts"], np.uint16)
    sorted_key_index_pairs = np.sort(
        keys.astype(np.uint64) << _KEY_BITS | np.arange(len(keys), dtype=np.uint64)
    )
    order = sorted_key_index_pairs.astype(np.uint32)
    starts = run_starts(sorted_key_index_pairs >> _KEY_BITS)
    key_sums = np.minimum(
        np.add.reduceat(counts[order], starts, dtype=np.int64), _MAX_COUNT
    )
    totals = np.empty(len(keys), np.uint16)
    totals[order] = np.repeat(key_sums, np.diff(starts, append=len(keys)))

    shared_indices = np.flatnonzero(totals > 1)
    starts = run_starts(row_indices[shared_indices])
    group_keys = tallies.select(["bucket", "batch"]).take(
        row_indices[shared_indices][starts]
    )
    return pa.table(
        [
            *group_keys.columns,
            _pack_arrays(keys[shared_indices], starts),
            _pack_arrays(totals[shared_indices], starts),
        ],
        _SHINGLE_COUNTS_SCHEMA,
    )


def _sort_shingles_by_frequency(
    batch: pa.Table, answers: pa.Table, *, width: int, dropped_bits: int
) -> pa.Table:
    if not len(answers):
        return _SHINGLE_SETS_SCHEMA.empty_table()
    originals = answers.select(["doc_id", "digest"]).drop_null()
    shingles, sizes = _build_shingle_sets(batch, originals, width)
    totals = answers.select(["bucket", "keys", "counts"]).drop_null()
    (keys, row_indices), (counts, _) = unpack_arrays(
        totals["keys"], np.uint32
    ), unpack_arrays(totals["counts"], np.uint16)
    shared_keys = (
        totals["bucket"].to_numpy().astype(np.uint64)[row_indices] << _KEY_BITS | keys
    )
    key_indices = (
        pc.index_in(shingles >> dropped_bits, pa.array(shared_keys))
        .fill_null(-1)
        .to_numpy()
    )

    shared_indices = np.flatnonzero(key_indices >= 0)
    doc_indices = np.searchsorted(np.cumsum(sizes), shared_indices, "right")
    counts = counts[key_indices[shared_indices]]
    order = np.lexsort((counts, doc_indices))
    starts = np.searchsorted(doc_indices, np.arange(len(sizes)))
    packed = _pack_arrays(shingles[shared_indices][order], starts), _pack_arrays(
        counts[order], starts
    )
    return pa.table([originals["doc_id"], sizes, *packed], _SHINGLE_SETS_SCHEMA)
