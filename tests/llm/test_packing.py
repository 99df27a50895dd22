"""Tests for tokenization and sequence packing, checked against the reference tokenizer and best-fit decreasing."""

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from chargetide.llm import jobs, packing
from chargetide.llm.tokens import TokenEncoder, read_vocabulary
from tests.llm.corpus import generate_text
from tests.support import sample, table, values

FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "'s",
    "It",
    "É",
    "é",
    "́",
    "İ",
    "Σ",
    "ß",
    ".",
    "!",
    "7",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    vocabulary = read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    encoder = TokenEncoder(vocabulary)
    assert encoder.goes_by_words == request.param.startswith("word")
    return encoder, Tokenizer.from_str(vocabulary)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(["sliced off", *texts])[1:]).to_pylist() == expected


@given(st.lists(st.integers(1, 24), max_size=120))
def test_packing_plan_matches_best_fit_decreasing(lengths):
    expected_fills = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (fill for fill in expected_fills if fill + length <= 24), default=None
        )
        expected_fills.append(
            length
            if best_fit is None
            else expected_fills.pop(expected_fills.index(best_fit)) + length
        )

    planned_fills = Counter()
    placed_counts = Counter()
    for slots in packing.plan_slots(Counter(lengths), 24):
        assert slots.first_rank == placed_counts[slots.length]
        placed_counts[slots.length] += slots.pieces
        for sequence_id in range(
            slots.first_sequence,
            slots.first_sequence + slots.pieces // slots.per_sequence,
        ):
            assert planned_fills[sequence_id] == slots.first_offset
            planned_fills[sequence_id] += slots.per_sequence * slots.length
    assert placed_counts == Counter(lengths) and sorted(
        planned_fills.values()
    ) == sorted(expected_fills)


def test_packing_plan_size_is_bounded_for_large_corpus():
    assert (
        len(packing.plan_slots({length: 10**12 // length for length in range(1, 2049)}))
        < 20_000
    )


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    tokenizer = Tokenizer.from_str(read_vocabulary())
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, generate_text(0, 5000)),
    ]
    rows += [(6, "x y"), (6, "x y"), (None, "z")]
    documents_df = table(spark, "doc_id long, text string", rows).withColumn(
        "length", lit("old")
    )
    pieces_df = packing.tokenize_and_split(documents_df, capacity=64).withColumns(
        {"key": lit("mine"), "offset": lit("old")}
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    assert values(
        packed_df.filter("doc_id < 5"),
        "doc_id",
        "piece",
        "start",
        "length",
        "key",
        by=["doc_id", "piece"],
    ) == [
        (*piece, "mine")
        for piece in [
            (1, 0, 0, 1),
            (2, 0, 0, 1),
            (3, 0, 0, 64),
            (4, 0, 0, 64),
            (4, 1, 64, 1),
        ]
    ]
    actual = Counter()
    for sequence in packing.assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4")
        assert len(ids) == sequence.length <= 64
        actual.update(
            zip(sequence.doc_ids, map(tuple, np.split(ids, sequence.offsets[1:])))
        )
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 0]) for doc_id, text in rows
    ]
    assert actual == Counter(
        (n, tuple(ids[start : start + 64]))
        for n, ids in encoded
        for start in range(0, len(ids), 64)
    )

    assert packing.pack_pieces(
        packing.tokenize_and_split(documents_df.limit(0))
    ).isEmpty()
    with pytest.raises(ValueError, match="length"):
        packing.pack_pieces(pieces_df, 63)


def test_job_packs_sample_contiguously_with_minimal_padding(spark, small_dir):
    tokenizer = Tokenizer.from_str(read_vocabulary())
    ids_by_doc = {
        row["doc_id"]: [*tokenizer.encode(row["text"]).ids, 0]
        for row in sample(small_dir, "documents").to_pylist()
    }
    fills = Counter()
    for piece in jobs.packed_documents(spark, small_dir).orderBy("offset").collect():
        piece_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + 2048]
        assert (piece.start, piece.length, piece.offset) == (
            2048 * piece.piece,
            len(piece_ids),
            fills[piece.sequence_id],
        )
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_ids, "<u4").tobytes())
        fills[piece.sequence_id] += piece.length
    assert (
        fills.total() == sum(map(len, ids_by_doc.values()))
        and max(fills.values()) <= 2048
    )
    assert len(fills) <= fills.total() / 2048 + 2
