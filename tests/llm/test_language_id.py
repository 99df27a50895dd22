"""Tests for language identification against a byte-by-byte reference coder and on held-out documents."""

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from chargetide.llm import jobs, language_id
from tests.llm.corpus import make_documents, generate_text
from tests.support import sample, table, values

LABELLED_SCHEMA = "lang string, text string"


def context_byte_pairs(text: str, order: int) -> list[tuple[bytes, int]]:
    content = b"\xff" * order + re.sub(
        rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode()
    )
    return [(content[n - order : n], content[n]) for n in range(order, len(content))]


def reference_code_length(text: str, training_texts: list[str], order: int) -> float:
    """Compute the code length in bits, byte by byte, using PPM with escape method C and exclusion."""
    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair
        for training_text in training_texts
        for pair in context_byte_pairs(training_text, order)
    ):
        for backoff in range(order + 1):
            counts_by_context[context[backoff:]][byte] += 1
    bits = 0.0
    for context, byte in context_byte_pairs(text, order):
        excluded = set()
        for counts in filter(
            None,
            (counts_by_context.get(context[backoff:]) for backoff in range(order + 1)),
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [1, 3, 6])
def test_code_lengths_match_reference_across_chunk_boundaries(
    spark, monkeypatch, order
):
    monkeypatch.setattr(language_id, "_GRAMS_AT_ONCE", 100)
    training_data = {
        lang: [generate_text(seed, 80, lang) + ". The END!" for seed in (0, 0, 1)]
        for lang in ("aa", "bb")
    }
    rows = [(lang, text) for lang, texts in training_data.items() for text in texts]
    rows += [(None, "zzz"), ("cc", "1"), ("dd", None)]
    model = language_id.train(table(spark, LABELLED_SCHEMA, rows), order)
    texts = [
        generate_text(5, 30),
        "K",
        generate_text(6, 9, "bb") + " 12, 日本語",
        "the end",
    ]
    bits, sizes = model.load(*model.parts).code_lengths(pa.array(texts))
    assert model.languages == ["aa", "bb"] and sizes.tolist() == [
        len(context_byte_pairs(text, order)) for text in texts
    ]
    expected = [
        reference_code_length(text, training_texts, order)
        for text in texts
        for training_texts in training_data.values()
    ]
    assert bits.ravel().tolist() == pytest.approx(expected)


def test_handles_edge_case_texts_ties_and_column_name_collisions(spark):
    training_data = [
        ("aa", generate_text(0, 500)),
        ("twin", generate_text(0, 500)),
        ("bb", generate_text(1, 500, "bb")),
    ]
    model = language_id.train(table(spark, LABELLED_SCHEMA, training_data))
    mixed_language_text = (
        f"{generate_text(2, 100_000)} {generate_text(3, 300_000, 'bb')}"
    )
    docs_df = make_documents(
        spark, [None, "", "12 … !", generate_text(4, 20), mixed_language_text]
    )
    docs_df = docs_df.union(docs_df.filter("doc_id = 3")).withColumns(
        {"score": lit("old"), "prediction": lit(7)}
    )
    assert values(
        language_id.identify_languages(docs_df, model),
        "lang_pred",
        "score",
        "prediction",
        by="doc_id",
    ) == [
        *[("und", 0.0, 7)] * 3,
        *[("aa", 0.5, 7)] * 2,
        ("bb", 1.0, 7),
    ]
    assert language_id.identify_languages(docs_df.limit(0), model).isEmpty()


def test_empty_model_predicts_undetermined(spark):
    docs_df = make_documents(spark, [generate_text(4, 20, "bb")])
    empty_model = language_id.train(table(spark, LABELLED_SCHEMA, []))
    assert values(
        language_id.identify_languages(docs_df, empty_model),
        "lang_pred",
        "score",
        by="doc_id",
    ) == [("und", 0)]


@pytest.mark.parametrize("order, grams_per_part", [(1, 40), (3, 300)])
def test_code_lengths_are_independent_of_model_shard_size(spark, order, grams_per_part):
    training_data = {
        "aa": generate_text(0, 900),
        "bb": generate_text(1, 300, "bb"),
        "twin": generate_text(0, 900),
    }
    model = language_id.train(
        table(spark, LABELLED_SCHEMA, list(training_data.items())),
        order,
        grams_per_part,
    )
    texts = [
        generate_text(2, 30),
        generate_text(2, 30),
        f"{generate_text(3, 20, 'bb')} unseen 日本語 {generate_text(4, 2)}",
    ]
    expected = [
        (
            lang,
            score,
            pytest.approx(
                reference_code_length(text, [training_data[lang]], order)
                / len(context_byte_pairs(text, 1))
            ),
        )
        for text, lang, score in zip(texts, ["aa", "aa", "bb"], [0.5, 0.5, 1])
    ]
    predictions_df = language_id.identify_languages(
        make_documents(spark, [*texts, None, "12"]), model
    )
    assert (
        values(predictions_df, "lang_pred", "score", "bits_per_byte", by="doc_id")
        == expected + [("und", 0, None)] * 2
    )
    assert len(model.parts) >= 3


def test_held_out_accuracy(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in sample(medium_dir, "documents").to_pylist()
    }
    predictions = jobs.document_languages(spark, medium_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels) and 0.28 < len(is_correct) / len(labels) < 0.38
    )
    assert sum(is_correct) / len(is_correct) > 0.98
