"""Tests for the Jaccard similarity join and its building blocks against brute-force results."""

import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, lit

from chargetide.llm import jobs
from chargetide.llm.components import find_connected_components
from chargetide.llm.jaccard_join import find_near_duplicates, find_similar_pairs
from chargetide.llm.prefixes import compute_signatures
from chargetide.llm.tables import skew_aware_join
from chargetide.llm.verification import Effort, JaccardVerifier, build_bitmaps
from chargetide.llm.words import tokenize_whitespace
from chargetide.sources.storage import materialize
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    run_duckdb_query,
    generate_text,
)
from tests.support import assert_tables_equal, table, values


def brute_force_clusters(
    texts: list, shingle_words: int, percent: int
) -> list[tuple[int, int]]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[n : n + shingle_words])
            for n in range(max(len(words) - shingle_words + 1, 1))
        }
        - {()}
        for words in tokenized
    ]
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return list(zip(map(len, shingles), roots))


@given(st.lists(st.text("aAbÉé \t\n\x00\xa0", max_size=40), min_size=1, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = tokenize_whitespace(pa.array(texts)).by_text()
    words = [text.encode().lower().split() for text in texts]
    pairs = {
        pair
        for words_and_hashes in zip(words, hashes, strict=True)
        for pair in zip(*words_and_hashes, strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0, 10**6), st.integers(1, 300), st.sampled_from([30, 50, 75, 90, 100])
)
def test_sets_at_threshold_share_a_signature_within_size_bounds(
    seed, union_size, percent
):
    rng = np.random.default_rng(seed)
    tokens = rng.integers(2**64, size=union_size, dtype=np.uint64)
    counts = np.sort(rng.choice([2, 100, 9000], union_size))
    # Bias the tokens that are in only one set toward the rarest, which is the worst case for prefix filtering.
    diff_size = union_size - -(-union_size * percent // 100)
    side = np.zeros(union_size, int)
    side[
        rng.permutation(min(union_size, diff_size + seed % 3 * diff_size))[:diff_size]
    ] = rng.integers(1, 3, diff_size)
    sizes = [int((side != other).sum()) for other in (1, 2)]
    (left_keys, left_max_sizes), (right_keys, right_max_sizes) = (
        compute_signatures(tokens[side != other], counts[side != other], size, percent)
        for other, size in zip((1, 2), sizes)
    )
    assert set(left_keys[left_max_sizes >= sizes[1]]) & set(
        right_keys[right_max_sizes >= sizes[0]]
    )


def test_rare_tokens_are_indexed_individually_and_frequent_tokens_only_in_combination():
    tokens = np.random.default_rng(0).integers(2**64, size=4000, dtype=np.uint64)
    rare_signatures, _ = compute_signatures(tokens, np.full(4000, 2), 4000, 75)
    assert set(rare_signatures) == set(tokens[:1001])
    for count in (100, 9000):
        frequent_signatures, _ = compute_signatures(
            tokens, np.full(4000, count), 4000, 75
        )
        assert (
            not set(frequent_signatures) & set(tokens)
            and 1001 <= len(frequent_signatures) < 4 * 4000
        )


def test_clusters_match_brute_force_with_many_near_duplicates_and_small_blocks(spark):
    rng = random.Random(1)
    base_text = generate_text(0, 120)
    shared_passage = generate_text(1, 60)
    texts = [
        replace_random_words(base_text, n, rng.randint(1, 5)) for n in range(90)
    ] + [replace_random_words(base_text, 7, 2)] * 20
    texts += [
        f"{generate_text(100 + n, rng.randint(0, 25))} {shared_passage}"
        for n in range(40)
    ]
    texts += [
        " ".join(generate_text(2, 260).split()[n : n + 100]) for n in range(0, 160, 11)
    ]
    texts += [
        generate_text(3, 30_000),
        replace_random_words(generate_text(3, 30_000), 0, 400),
        replace_random_words(generate_text(3, 30_000), 1, 2_000),
    ]
    texts += [None, None, "", " \n", "one", "ONE\t", "É", "é"]
    texts += ["a b c d", "a b c d e", "a b c d e f g", "a b c d e f g h"]
    rng.shuffle(texts)
    docs_df = make_documents(spark, texts).withColumns(
        {"size": lit("x"), "digest": lit(1), "component_id": lit(1)}
    )
    clusters_df = find_near_duplicates(docs_df, class_limits=(3, 30), block_size=8)
    assert values(
        clusters_df, "n_shingles", "component_id", by="doc_id"
    ) == brute_force_clusters(texts, 5, 75)


def test_clusters_match_brute_force_when_every_token_is_frequent(spark):
    rng = random.Random(2)
    texts = [
        " ".join(map(str, rng.sample(range(40), rng.randint(6, 22))))
        for _ in range(300)
    ]
    clusters_df = find_near_duplicates(
        make_documents(spark, texts),
        shingle_words=1,
        percent=52,
        class_limits=(5, 105),
        block_size=16,
    )
    expected = brute_force_clusters(texts, 1, 52)
    assert values(clusters_df, "n_shingles", "component_id", by="doc_id") == expected
    assert 20 < len({root for _, root in expected}) < 280


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rng = random.Random(4)
    sets = [{*rng.sample(range(16), rng.randint(8, 14)), 100 + n} for n in range(80)]
    texts = [" ".join(map(str, words)) for words in sets]
    metrics = Effort.of(spark)
    pairs_df = find_similar_pairs(
        make_documents(spark, texts + texts[:3]),
        1,
        60,
        class_limits=(5, 55),
        block_size=4,
        effort=metrics,
    )
    assert metrics.verified.value < metrics.screened.value <= 80 * 79 / 2
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(80), 2)
    ]
    assert (
        sorted(pairs_df.collect())
        == [pair for pair in scored_pairs if pair[2] >= 0.6]
        != []
    )


@settings(max_examples=100, deadline=None)
@given(st.integers(0, 10**6), st.sampled_from([30, 75, 100]))
def test_bitmap_filter_has_no_false_negatives_at_any_width(seed, percent):
    rng = np.random.default_rng(seed)
    shingles = rng.integers(2**64, size=rng.integers(1, 400), dtype=np.uint64)
    keep_prob = rng.uniform(0.3, 1.2, (20, 1))
    membership = rng.random((20, len(shingles))) < keep_prob
    singleton_counts = rng.choice([0, 0, 1, 20], 20)
    sizes = membership.sum(axis=1) + singleton_counts
    overlaps = membership.astype(int) @ membership.T
    packed_shingles = pa.array([shingles[mask].tobytes() for mask in membership])
    sketches = pa.table(
        {
            "size": sizes,
            "lone": singleton_counts,
            "bitmap": build_bitmaps(packed_shingles, pa.array(sizes)),
        }
    )
    candidate_mask = JaccardVerifier(percent, Mock()).screen(
        sketches, sketches, np.ones((20, 20), bool)
    )
    assert candidate_mask[
        100 * overlaps >= percent * (np.add.outer(sizes, sizes) - overlaps)
    ].all()


def test_templated_pages_are_screened_once_and_only_likely_matches_are_verified(spark):
    rng = random.Random(0)
    template = generate_text(0, 200)
    variants = [
        (generate_text(100 + n, 12), generate_text(200 + n, 12)) for n in range(40)
    ]
    for num_pages in (200, 800):
        texts = [
            " ".join([template, *map(rng.choice, variants)])
            for _ in range(num_pages * 9 // 10)
        ]
        texts += [
            replace_random_words(text, n, 3)
            for n, text in enumerate(texts[: num_pages // 10])
        ]
        metrics = Effort.of(spark)
        clusters_df = find_near_duplicates(
            make_documents(spark, texts), block_size=32, effort=metrics
        )
        if num_pages == 200:
            assert values(
                clusters_df, "n_shingles", "component_id", by="doc_id"
            ) == brute_force_clusters(texts, 5, 75)
        num_pairs = num_pages * (num_pages - 1) / 2
        assert (
            num_pages // 10 <= metrics.verified.value < num_pages / 2
            and metrics.screened.value < num_pairs + 32 * num_pages
        )


def test_link_counts_include_exact_duplicates_but_not_transitive_matches(
    spark, tmp_path
):
    # Adjacent texts are similar, but the first and last are not.
    first, middle, last = (
        " ".join(generate_text(5, 130).split()[n : n + 100]) for n in (0, 11, 22)
    )
    texts = [
        first,
        first,
        first,
        middle,
        last,
        last,
        generate_text(6, 50),
        None,
        "",
        "",
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = jobs.near_duplicate_links(spark, str(tmp_path), str(tmp_path / "out"))
    assert values(result_df, "n_links", by="doc_id") == [3, 3, 3, 5, 2, 2, 0, 0, 0, 0]
    assert values(result_df, "component_id", by="doc_id") == [
        0,
        0,
        0,
        0,
        0,
        0,
        6,
        7,
        8,
        9,
    ]
    links_df = spark.read.parquet(str(tmp_path / "out" / "links"))
    assert values(links_df, "doc_id", "other_id", by="doc_id") == [(0, 3), (3, 4)]


def test_handles_null_and_duplicate_ids(spark):
    docs_df = table(
        spark,
        "doc_id long, text string",
        [(None, "a b"), (4, "a b"), (4, "a b"), (-2, "A  b"), (5, "a b")],
    )
    assert values(
        find_near_duplicates(docs_df), "doc_id", "component_id", "n_copies", by="doc_id"
    ) == [
        (-2, -2, 1),
        (4, -2, 2),
        (5, -2, 2),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        find_near_duplicates(make_documents(spark, []), percent=0)


def test_long_shuffled_chain_forms_one_connected_component(spark):
    nodes = random.Random(3).sample(range(60), 60)
    edges_df = table(
        spark, "node long, parent long", [*zip(nodes, nodes[1:]), (70, 71), (80, 80)]
    )
    components_df = find_connected_components(edges_df, materialize)
    assert values(components_df, "node", "parent", by="node") == [
        *((node, 0) for node in range(1, 60)),
        (71, 70),
    ]


def test_skew_aware_join_handles_hot_cold_and_unmatched_keys(spark):
    skewed_df = spark.range(3000).select(
        "id", greatest(col("id") - 2997, lit(0)).alias("key")
    )
    lookup_df = table(
        spark, "key long, fact string, weight long", [(0, "hot", 2998), (1, "cold", 1)]
    )
    counts_df = (
        skew_aware_join(skewed_df, lookup_df, ["key"], "left")
        .groupBy("key", "fact")
        .count()
    )
    assert values(counts_df, "fact", "count", by="key") == [
        ("hot", 2998),
        ("cold", 1),
        (None, 1),
    ]


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_duckdb_query(medium_dir, "documents", jobs.NEAR_DUPLICATE_GROUPS_SQL)
    assert_tables_equal(jobs.near_duplicate_groups(spark, medium_dir), expected)
