"""Best-fit bin packing of documents into training sequences, planned from a histogram of their lengths.

Pieces of equal length are interchangeable, as are identically filled sequences. Best-fit decreasing can
therefore run on counts, with time and memory that depend on the capacity rather than the corpus size.
Each piece is then assigned a slot in the plan based on its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from chargetide.llm.batches import (
    MIB,
    Batches,
    expand_counts,
    map_batches,
    slice_by_bytes,
)
from chargetide.llm.tables import unnest_columns, nest_columns
from chargetide.llm.tokens import TokenEncoder, read_vocabulary
from chargetide.llm.words import valid_text
from chargetide.operators.skew import with_running_total
from chargetide.sources.storage import materialize

SEQUENCE_LENGTH = 2048

# Larger batches have a lower proportion of distinct words to encode.
_ENCODE_BATCH_BYTES = 16 * MIB

_PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
    ]
    + [("token_ids", pa.binary())]
)


class SlotAllocation(NamedTuple):
    """Slots for ``pieces`` pieces of equal length, ``per_sequence`` in each of a range of consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``), append ``end_id``, and split only those longer than ``capacity``.

    Each row has ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and
    ``token_ids``, packed as little-endian uint32. Only a document's last piece can be shorter than ``capacity``.

    A null or empty text yields one piece containing only ``end_id``, and texts are never truncated. Every
    row is treated as a document, even if its id is duplicated or null. Other columns are ignored, and empty
    input gives an empty result.
    """
    if capacity < 1:
        raise ValueError("Expected capacity >= 1")
    vocabulary = read_vocabulary(tokenizer_path)

    def tokenize_batches(batches: Batches) -> Iterator[list]:
        encoder = TokenEncoder(vocabulary)
        for batch in batches:
            for batch_slice in slice_by_bytes(batch["text"], _ENCODE_BATCH_BYTES):
                doc_ids, texts = batch[batch_slice].columns
                token_ids = encoder.encode(texts)
                yield from (
                    _build_piece_columns(
                        doc_ids[chunk], token_ids[chunk], capacity, end_id
                    )
                    for chunk in slice_by_bytes(texts)
                )

    return map_batches(
        documents.select(col("doc_id").cast("long"), valid_text("text")),
        tokenize_batches,
        _PIECE_SCHEMA,
    )


def plan_slots(
    histogram: Mapping[int, int], capacity: int = SEQUENCE_LENGTH
) -> list[SlotAllocation]:
    """Run best-fit decreasing on a histogram of lengths, placing each piece where it leaves the least free space."""
    plan, n_sequences = [], 0
    # Ranges of identically filled sequences, as (free space, first sequence, count). Each length adds at most two.
    bin_ranges: list[tuple[int, int, int]] = []
    for length, total in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := total - rank:
            best_fit_idx = bisect_left(bin_ranges, (length,))
            if best_fit_idx < len(bin_ranges):
                free_space, first_seq, count = bin_ranges.pop(best_fit_idx)
            else:
                free_space = capacity
                first_seq = n_sequences
                count = -(-remaining // (capacity // length))
                n_sequences += count
            per_sequence = min(free_space // length, remaining)
            n_used = min(count, remaining // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    n_used * per_sequence,
                    first_seq,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            insort(bin_ranges, (free_space - per_sequence * length, first_seq, n_used))
            if n_used < count:
                insort(bin_ranges, (free_space, first_seq + n_used, count - n_used))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a 0-based ``sequence_id`` and an ``offset`` within it.

    Offsets are contiguous from 0. Pieces of equal length are assigned slots in ``doc_id``, ``piece`` order,
    so the result is deterministic. Duplicate rows and rows with null ids get slots like any other.
    All columns are preserved, except that existing output columns are replaced. Empty input gives an empty
    result, and a length that is null or outside 1 to ``capacity`` raises ``ValueError``.
    """
    keyed = materialize(nest_columns(pieces, key=monotonically_increasing_id()))
    lengths = keyed.select(
        "key", "row.doc_id", "row.piece", col("row.length").cast("long").alias("length")
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Safe to broadcast: at most 2 * capacity sequence ranges, each with under sqrt(2 * capacity) distinct lengths.
    columns = (
        np.array(plan_slots(histogram, capacity), np.int64)
        .reshape(-1, len(SlotAllocation._fields))
        .T
    )
    plan = broadcast(
        pieces.sparkSession.createDataFrame(
            pa.table(list(columns), SlotAllocation._fields)
        )
    )

    # Any length can be a hot key, so rank all pieces in sorted blocks to avoid skew.
    ranked = with_running_total(
        lengths,
        ["length"],
        ["doc_id", "piece", "key"],
        lit(1),
        "rank",
        crowded=lit(True),
    )
    slot = col("rank") - 1 - col("first_rank")
    per_sequence = col("per_sequence")
    assignments = (
        ranked.join(plan, "length")
        .filter((slot >= 0) & (slot < col("pieces")))
        .select(
            "key",
            (col("first_sequence") + call_function("div", slot, per_sequence)).alias(
                "sequence_id"
            ),
            (col("first_offset") + slot % per_sequence * col("length")).alias("offset"),
        )
    )
    return unnest_columns(
        keyed.join(assignments, "key"),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``.

    ``packed`` is the output of :func:`pack_pieces`, so null and duplicate ids are included like any other. Other
    columns are ignored, and empty input gives an empty result.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate(
            "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _build_piece_columns(
    doc_ids: pa.Array, token_ids: pa.LargeListArray, capacity: int, end_id: int
) -> list:
    token_counts = token_ids.value_lengths().to_numpy()
    terminated_ids = np.insert(
        token_ids.flatten().to_numpy(), np.cumsum(token_counts), end_id
    ).astype("<u4", copy=False)
    doc_idx, piece_idx = expand_counts(token_counts // capacity + 1)
    lengths = np.minimum(token_counts[doc_idx] + 1 - piece_idx * capacity, capacity)
    serialized = [
        piece_tokens.tobytes()
        for piece_tokens in np.split(terminated_ids, np.cumsum(lengths)[:-1])
    ]
    return [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        piece_idx * capacity,
        lengths,
        serialized,
    ]
