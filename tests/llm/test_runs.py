"""Tests for periodic run detection, checked against a brute-force search over all periods and positions."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from chargetide.llm import jobs, runs
from tests.llm.corpus import make_documents
from tests.support import sample, table, values


def reference_runs(
    words: list, min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    """Return every run as (start, length, period), sorted by start and then period."""
    word_ids = {word: word_id for word_id, word in enumerate(words)}
    sequence = np.array([word_ids[word] for word in words])
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(
                sequence[period:] == sequence[:-period], prepend=False, append=False
            )
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_run = lengths >= max(min_words, min_repeats * period)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_report(words: list[bytes]) -> tuple:
    detected_runs = reference_runs(words)
    dropped_indices = {
        index
        for start, length, period in detected_runs
        for index in range(start + period, start + length)
    }
    top_run = max(detected_runs, key=lambda run: Fraction(*run[1:]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in detected_runs
    ).encode()
    collapsed_text = b" ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    )
    return (
        len(detected_runs),
        *top_run_stats,
        hashlib.sha256(serialized_runs).hexdigest(),
        hashlib.sha256(collapsed_text).hexdigest(),
    )


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate nested repetitions over a small vocabulary, some just below the minimum run length."""
    if not depth:
        return rng.choices("aAbc", k=rng.randint(1, 4))
    pattern = generate_nested_repeats(rng, depth - 1)
    repeated = (pattern * 7)[
        : rng.choice(
            [4 * len(pattern) - 1, 4 * len(pattern), rng.randint(1, 7 * len(pattern))]
        )
    ]
    return (
        generate_nested_repeats(rng, 0)
        + repeated
        + generate_nested_repeats(rng, rng.randrange(depth))
    )


@given(st.lists(st.integers(0, 1), max_size=24), st.integers(1, 8))
def test_z_function_finds_smallest_period(words, span):
    shifts = [
        n
        for n in range(1, span)
        if len(words) >= n + span and words[n : n + span] == words[:span]
    ]
    assert runs._smallest_period(words, span) == min(shifts, default=None)


@pytest.mark.parametrize(
    "tile_words, shared_bytes", [(4096, 2**20), (1, 2**20), (7, 300)]
)
def test_runs_match_brute_force_regardless_of_tiling_and_partitioning(
    spark, tile_words, shared_bytes
):
    rng = random.Random(tile_words)
    texts = [generate_nested_repeats(rng, depth) for depth in (1, 2, 3, 4) * 40]
    texts += (
        [rng.choices("ab", k=400) for _ in range(20)]
        + [["a"] * n for n in (5, 6, 7, 1000)]
        + [["a", "b"]] * 9
    )
    # Two runs with the same period that overlap by (period - 1) words.
    texts += [list("abc" * 30 + "ab" + "dab" * 30)]
    documents_df = make_documents(spark, [" ".join(words) for words in texts])
    shortened_df = runs.shorten_documents(
        documents_df, tile_words=tile_words, shared_bytes=shared_bytes
    )
    report_df = runs.build_run_report(documents_df, shortened_df)
    expected = [reference_report([word.encode() for word in words]) for words in texts]
    assert values(report_df, *report_df.columns[1:], by="doc_id") == expected
    periods = values(shortened_df, "runs.period", by="doc_id")
    assert (
        len(periods) == sum(report[0] > 0 for report in expected)
        and max(map(max, periods)) > 200
    )


def test_applies_stricter_thresholds_and_rejects_invalid_min_repeats(spark):
    rng = random.Random(1)
    texts = [generate_nested_repeats(rng, 3) for _ in range(60)]
    runs_df = runs.find_runs(
        make_documents(spark, list(map(" ".join, texts))),
        runs.RunRule(5, 21),
        tile_words=1,
    )
    expected = [
        (n, *run)
        for n, words in enumerate(texts)
        for run in reference_runs(words, 5, 21)
    ]
    assert (
        values(
            runs_df,
            "doc_id",
            "start",
            "length",
            "period",
            by=["doc_id", "start", "period"],
        )
        == expected
        != []
    )
    with pytest.raises(ValueError):
        runs.RunRule(min_repeats=3)


def test_handles_long_runs_and_periods_in_document_split_across_tasks(spark):
    pattern = " ".join(f"w{n}" for n in range(70_001))
    documents_df = make_documents(
        spark, [f"start {' '.join([pattern] * 4)} {'ha ' * 100_000}end"]
    )
    runs_df = runs.find_runs(documents_df)
    assert values(runs_df, "start", "length", "period", by="start") == [
        (1, 280_004, 70_001),
        (280_005, 100_000, 1),
    ]
    assert (
        runs.collapse_runs(documents_df, runs_df).first().text
        == f"start {pattern} ha end"
    )


def test_preserves_whitespace_and_columns_for_edge_case_rows(spark):
    repeated_text = " Title\n\nno\tno no\nno no  no\r\nThe end.\n"
    nbsp_text = "é é é é é é\xa0é é"
    documents = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, repeated_text),
        (4, repeated_text),
        (4, nbsp_text),
        (None, repeated_text),
    ]
    extra_columns = {
        name: lit(name) for name in ("runs", "start", "text_hash", "kept", "row")
    }
    documents = table(spark, "doc_id long, text string", documents).withColumns(
        extra_columns
    )
    collapsed_df = runs.collapse_runs(documents, runs.find_runs(documents))
    collapsed_row = (
        " Title\n\nno\r\nThe end.\n",
        [{"start": 1, "period": 1, "length": 6}],
        "kept",
    )
    assert collapsed_df.columns == documents.columns
    assert values(collapsed_df, "text", "runs", "kept", by=["doc_id", "text"]) == [
        collapsed_row,
        *((text, [], "kept") for text in ("", "", " \n")),
        collapsed_row,
        collapsed_row,
        (nbsp_text, [], "kept"),
    ]
    report_df = runs.build_run_report(documents, runs.shorten_documents(documents))
    assert values(report_df, *report_df.columns[1:], by=["doc_id", "n_runs"]) == [
        reference_report(text.encode().split())
        for text in (repeated_text, "", "", "", nbsp_text, repeated_text, repeated_text)
    ]
    assert runs.build_run_report(
        documents.limit(0), runs.shorten_documents(documents.limit(0))
    ).isEmpty()


def test_job_matches_reference_runs_on_sample_documents(spark, small_dir):
    texts = sample(small_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    runs_per_doc = values(
        jobs.documents_without_runs(spark, small_dir), "runs", by="doc_id"
    )
    actual = [
        [(run["start"], run["length"], run["period"]) for run in doc_runs]
        for doc_runs in runs_per_doc
    ]
    assert actual == [reference_runs(text.encode().split()) for text in texts]
