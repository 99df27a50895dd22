"""Tests for block-max WAND against exhaustive scoring, and for detecting synthetic benchmark items in documents."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from chargetide.llm import jobs
from chargetide.llm.decontamination import (
    Thresholds,
    find_leaks,
    flag_documents,
    find_unindexed_items,
)
from chargetide.llm.wand import BlockMaxIndex
from tests.llm.corpus import make_documents, replace_random_words, generate_text
from tests.support import assert_tables_equal, sample, table, values

ITEMS_SCHEMA = "item_id long, question string, answer string"


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 400), st.integers(1, 300))
def test_retrieval_matches_exhaustive_scoring(seed, num_entries, threshold):
    rng = np.random.default_rng(seed)
    impacts = (rng.pareto(1.5, (20, num_entries)) * 10 + 1).astype(int)
    impacts *= rng.random((20, num_entries)) < rng.random((20, 1))
    terms = rng.integers(2**64, size=20, dtype=np.uint64)
    query_mask = rng.random((15, 20)) < 0.4
    term_ids, entry_ids = np.nonzero(impacts)
    index = BlockMaxIndex(terms[term_ids], entry_ids, impacts[term_ids, entry_ids])

    query_ids, query_term_ids = np.nonzero(query_mask)
    indexed, posting_lists = index.find_lists(terms[query_term_ids])
    scores = query_mask @ impacts
    expected = [(*hit, scores[hit]) for hit in zip(*np.nonzero(scores >= threshold))]
    assert (
        sorted(index.retrieve(query_ids[indexed], posting_lists, threshold)) == expected
    )


def test_detects_questions_and_answers_without_false_positives(spark):
    question = generate_text(1, 30)
    answer = generate_text(2, 12, "bb")
    items = [
        (1, question, answer),
        (2, generate_text(3, 10), "B"),
        (3, generate_text(4, 700), None),
        (4, "too short", "yes"),
    ]
    snippets = [
        f"Q: {question.upper()}?\nA: “{answer.replace(' ', ' — ')}”",
        replace_random_words(question, 0, 2),
        answer,
        generate_text(3, 10),
        " ".join(generate_text(4, 700).split()[300:340]),
        " ".join(sorted(question.split())),
        " ".join(question.split()[:7]),
        "too short yes",
        "too short, no",
    ]
    docs_df = make_documents(
        spark,
        [
            f"{generate_text(10 + n, 170)} {text} {generate_text(30 + n, 300)}"
            for n, text in enumerate(snippets)
        ],
    )
    leaks_df = find_leaks(docs_df, table(spark, ITEMS_SCHEMA, items))
    actual = values(
        leaks_df, "doc_id", "item_id", "question_overlap", "answer_overlap", by="doc_id"
    )
    assert actual == [
        (0, 1, 1.0, 1.0),
        (1, 1, pytest.approx(0.85, abs=0.1), 0.0),
        (2, 1, 0.0, 1.0),
        (3, 2, 1.0, 0.0),
        (4, 3, 40 / 700, None),
        (7, 4, 1.0, 1.0),
    ]
    assert_tables_equal(
        find_leaks(docs_df, table(spark, ITEMS_SCHEMA, items), words_per_index=300),
        leaks_df,
    )


def test_detects_full_item_at_any_offset_and_in_scripts_without_spaces(spark):
    item = generate_text(1, 96)
    cjk_item = "今天的天气很好我们一起去公园散步吧"
    texts = [
        f"{generate_text(2, offset)} {item}" for offset in (*range(0, 400, 7), 300_000)
    ] + [f"他说：{cjk_item}。"]
    leaks_df = find_leaks(
        make_documents(spark, texts),
        table(spark, "item_id long, text string", [(1, item), (2, cjk_item)]),
    )
    actual = values(
        leaks_df, "question_overlap", "answer_overlap", "bm25_share", by="doc_id"
    )
    assert actual == [(1.0, 1.0, 1.0)] * len(texts)


def test_detects_every_13_gram_across_segment_and_answer_boundaries(spark):
    # All items share a boilerplate phrase and a run of one repeated word, so those terms have very low IDF.
    boilerplate = f"{generate_text(0, 14, 'bb')} {'la ' * 14}"
    items = [
        (
            n,
            f"{generate_text(n, 9 + 40 * n)} {boilerplate} {generate_text(10 + n, 20)}",
            generate_text(20 + n, 2 + 25 * n),
        )
        for n in range(4)
    ]
    words_by_item = {n: f"{question} {answer}".split() for n, question, answer in items}
    ngrams = [
        " ".join(words[start : start + 13])
        for words in words_by_item.values()
        for start in range(len(words) - 12)
    ]
    docs_df = make_documents(
        spark, [f"{'x ' * (n % 400)}{ngram} y" for n, ngram in enumerate(ngrams)]
    )
    item_texts = {
        item_id: " ".join(["", *words, ""]) for item_id, words in words_by_item.items()
    }
    expected = [
        (n, item_id)
        for n, ngram in enumerate(ngrams)
        for item_id in item_texts
        if f" {ngram} " in item_texts[item_id]
    ]
    leaks_df = find_leaks(docs_df, table(spark, ITEMS_SCHEMA, items))
    assert values(leaks_df, "doc_id", "item_id", by=["doc_id", "item_id"]) == expected


def test_short_items_require_full_match_and_items_under_two_words_are_unindexed(spark):
    items_df = table(
        spark,
        "item_id long, text string",
        [(n, generate_text(n, n)) for n in range(8)] + [(8, None), (9, "?!")],
    )
    texts = [f"x {generate_text(n, n)} x" for n in range(8)] + [
        f"x {generate_text(n, n - 1)} x" for n in range(2, 8)
    ]
    actual = values(
        find_leaks(make_documents(spark, texts), items_df),
        "doc_id",
        "item_id",
        "matched_words",
        by="doc_id",
    )
    assert actual == [(n, n, n) for n in range(2, 8)]
    assert values(
        find_unindexed_items(items_df), "item_id", "n_words", by="item_id"
    ) == [(0, 0), (1, 1), (8, 0), (9, 0)]


def test_scores_match_reference_bm25(spark):
    rng = random.Random(0)
    items = [rng.choices("abcdefgh", k=rng.randint(20, 60)) for _ in range(25)]
    item_term_freqs = [Counter(pairwise(words)) for words in items]
    mean_length = sum(tf.total() for tf in item_term_freqs) / len(item_term_freqs)

    def bm25(query: list[str], tf: Counter) -> float:
        doc_freqs = Counter(term for item_tf in item_term_freqs for term in item_tf)
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        idf = {
            term: math.log(1 + (len(item_term_freqs) - count + 0.5) / (count + 0.5))
            for term, count in doc_freqs.items()
        }
        return sum(
            idf[term] * tf[term] * 2.2 / (tf[term] + length_norm)
            for term in set(pairwise(query))
        )

    docs_df = make_documents(spark, [" ".join(words[3:18]) for words in items])
    benchmark_df = table(
        spark,
        ITEMS_SCHEMA,
        [(n, " ".join(words), None) for n, words in enumerate(items)],
    )
    expected = [
        bm25(words[3:18], tf) / bm25(words, tf)
        for words, tf in zip(items, item_term_freqs)
    ]
    leaks_df = find_leaks(docs_df, benchmark_df, Thresholds(overlap=1))
    assert values(leaks_df, "bm25_share", by="doc_id") == pytest.approx(
        expected, abs=1e-5
    )


def test_handles_edge_case_rows(spark):
    item = generate_text(1, 12)
    head = " ".join(generate_text(1, 12).split()[:6])
    tail = " ".join(generate_text(1, 12).split()[6:])
    docs = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (None, item),
        (4, head),
        (5, tail),
    ]
    docs = (
        table(spark, "doc_id long, text string", docs)
        .coalesce(1)
        .withColumn("item_ids", lit("old"))
    )
    benchmark_df = table(
        spark,
        "item_id long, text string",
        [(7, item), (7, item), (8, item), (9, None), (None, item)],
    )
    flagged_df = flag_documents(
        docs, find_leaks(docs, benchmark_df.withColumn("item", lit(0)))
    )
    clean, leaked = (False, []), (True, [7, 8])
    expected = [leaked, clean, clean, leaked, leaked, clean, clean]
    assert values(flagged_df, "contaminated", "item_ids", by="doc_id") == expected
    assert (
        find_leaks(docs, benchmark_df.limit(0)).isEmpty()
        and find_leaks(docs.limit(0), benchmark_df).isEmpty()
    )


def test_job_flags_exactly_the_documents_containing_an_item(spark, medium_dir):
    def normalize_text(row: dict) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", row["text"].lower()), ""])

    items = {
        item["item_id"]: normalize_text(item)
        for item in sample(medium_dir, "benchmark").to_pylist()
    }
    texts = map(
        normalize_text, sample(medium_dir, "documents").sort_by("doc_id").to_pylist()
    )
    expected = [
        sorted(item_id for item_id, item in items.items() if item in text)
        for text in texts
    ]
    assert (
        values(jobs.benchmark_contamination(spark, medium_dir), "item_ids", by="doc_id")
        == expected
    )
    assert any(expected)
