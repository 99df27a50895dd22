"""Tests for Lempel-Ziv fingerprints against the exact Jaccard similarity of reference phrase sets."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, expr, lit

from chargetide.llm import fingerprints, jobs, phrases
from chargetide.llm.words import hash_spans
from tests.llm.corpus import replace_random_words, generate_text
from tests.support import sample, table, values

EDITS_SCHEMA = "doc_id long, text string, edited_text string, next_id long"


def reference_phrases(content: bytes, capacity: int | None = None) -> set[bytes]:
    """Return the LZ78 phrases of `content`, using a trie that is reset when it holds `capacity` phrases."""
    node = root = {}
    phrase_set, current_phrase, size = set(), [], 0
    for byte in content:
        current_phrase.append(byte)
        if byte in node:
            node = node[byte]
            continue
        node[byte], size = {}, size + 1
        phrase_set.add(bytes(current_phrase))
        if size == capacity:
            root, size = {}, 0
        node, current_phrase = root, []
    return phrase_set


def exact_jaccard_similarity(left_text: str, right_text: str) -> float:
    left = reference_phrases(left_text.encode())
    right = reference_phrases(right_text.encode())
    return len(left & right) / len(left | right) if left | right else 1.0


@given(st.lists(st.integers(0, 2), max_size=200).map(bytes), st.integers(1, 80))
def test_phrases_match_reference_parser(content, capacity):
    dictionaries = list(phrases.iter_phrase_dictionaries(content, capacity))
    assert set().union(*dictionaries) == reference_phrases(content, capacity)
    assert max(map(len, dictionaries)) <= capacity


@pytest.mark.parametrize("capacity", [100, 1 << 20])
def test_batch_parsing_matches_per_text_parsing(capacity):
    rng = np.random.default_rng(0)
    contents = [
        bytes(rng.integers(rng.choice([1, 2, 30, 256]), size=n % 200, dtype=np.uint8))
        for n in range(600)
    ]
    hashes_by_text = [set() for _ in contents]
    for text_indices, hashes in phrases.iter_phrase_hashes(
        pa.array(contents), capacity
    ):
        for text_index, phrase_hash in zip(text_indices, hashes):
            hashes_by_text[text_index].add(phrase_hash)
    for content, actual in zip(contents, hashes_by_text):
        expected = list(reference_phrases(content, capacity))
        lengths = np.array(list(map(len, expected)), int)
        assert actual == set(
            hash_spans(b"".join(expected), np.cumsum(lengths) - lengths, lengths)
        )


@pytest.mark.parametrize("slots, standard_error", [(128, 0.045), (4096, 0.008)])
def test_fingerprint_similarity_is_unbiased_jaccard_estimate(
    spark, slots, standard_error
):
    pairs = []
    for n, num_words in enumerate([5, 40, 300, 2000] * 12):
        text = generate_text(n, num_words)
        other = generate_text(100 + n, num_words, "aa" if n % 3 else "bb")
        pairs += [
            (text, other),
            (text, replace_random_words(text, n, 2)),
            (text, text[: len(text) * n // 48] + other[:num_words]),
        ]
    edits_df = table(spark, EDITS_SCHEMA, [(n, *pair) for n, pair in enumerate(pairs)])
    estimates = values(
        fingerprints.measure_edits(edits_df, slots), "near_edited", by="doc_id"
    )
    errors = np.subtract(estimates, [exact_jaccard_similarity(*pair) for pair in pairs])
    assert abs(errors.mean()) < standard_error / 2 and errors.std() < standard_error
    assert min(estimates) < 0.1 and max(estimates) > 0.9


def test_long_text_suffix_affects_fingerprint_after_dictionary_reset(spark):
    prefix = generate_text(0, 100_000)
    suffixes = (generate_text(1, 50_000, "bb"), generate_text(2, 50_000).upper())
    texts_df = table(
        spark,
        "a string, b string",
        [tuple(f"{prefix} {suffix}" for suffix in suffixes)],
    )
    fingerprint_pairs = [
        [fingerprints.fingerprint(texts_df[name], 128, capacity) for name in "ab"]
        for capacity in (1000, 1 << 20)
    ]
    pairs_df = texts_df.select(
        *(array(*pair).alias(f"pair{n}") for n, pair in enumerate(fingerprint_pairs))
    )
    similarity_df = pairs_df.select(
        *(
            fingerprints.fingerprint_similarity(pair[0], pair[1])
            for pair in map(col, pairs_df.columns)
        )
    )
    assert all(0.15 < similarity < 0.7 for similarity in similarity_df.first())


def test_handles_edge_case_rows(spark):
    edits = [
        (1, None, "", 2),
        (2, "", "é😀", 3),
        (3, "é😀", "é😀", 3),
        (3, "é😀", None, None),
        (None, "é😀", "é😀", 99),
    ]
    edits = table(spark, EDITS_SCHEMA, edits).withColumns(
        {name: lit("x") for name in ("fingerprint", "likeness", "row")}
    )
    metrics_df = fingerprints.measure_edits(edits)
    assert values(
        metrics_df,
        "doc_id",
        "n_chars",
        "near_edited",
        "near_next",
        by=["doc_id", "near_edited"],
    ) == [
        (None, 2, 1.0, None),
        (1, 0, 1.0, 1.0),
        (2, 0, 0.0, 0.0),
        (3, 2, 0.0, None),
        (3, 2, 1.0, 1.0),
    ]
    fingerprinted_df = fingerprints.with_fingerprints(edits)
    assert fingerprinted_df.columns == edits.columns
    hex_fingerprints = [
        fingerprint.hex()
        for fingerprint in values(fingerprinted_df, "fingerprint", by="doc_id")
    ]
    assert hex_fingerprints == values(metrics_df, "fingerprint", by="doc_id")
    assert fingerprints.measure_edits(edits.limit(0)).isEmpty()
    assert (
        edits.select(
            fingerprints.fingerprint_similarity(lit(b"ab"), lit(b"abc"))
        ).first()[0]
        is None
    )
    with pytest.raises(ValueError):
        fingerprints.fingerprint(col("text"), slots=0)


def test_with_similarity_handles_skewed_join_key(spark):
    lookup_df = table(
        spark,
        "doc_id long, fingerprint binary",
        [(1, b"ab\0\0"), (1, b"aa\0\0"), (2, b"xyz\0")],
    )
    skewed_df = spark.range(3000).select(
        lit(b"acz\0").alias("fingerprint"), expr("if(id < 5, 2, 1) AS other_id")
    )
    counts_df = (
        fingerprints.with_similarity(skewed_df, lookup_df)
        .groupBy("other_id", "likeness")
        .count()
    )
    assert values(counts_df, "likeness", "count", by="other_id") == [
        (1 / 3, 2995),
        (1 / 3, 5),
    ]


def test_sample_fingerprints_are_deterministic_and_collide_only_for_near_duplicates(
    spark, medium_dir
):
    texts = sample(medium_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    pairs = set(
        zip(
            texts,
            values(
                jobs.document_fingerprints(spark, medium_dir),
                "fingerprint",
                by="doc_id",
            ),
        )
    )
    assert len(pairs) == len(set(texts))
    text_by_fingerprint = {fp: text for text, fp in pairs}
    assert all(
        text == text_by_fingerprint[fp]
        or exact_jaccard_similarity(text, text_by_fingerprint[fp]) > 0.9
        for text, fp in pairs
    )
