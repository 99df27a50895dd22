"""Tests for the quality classifier and its site priors."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from chargetide.llm import markers, quality
from chargetide.llm.tables import url_host, url_section
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text
from tests.support import table, values

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy(spark, medium_dir):
    documents_df, labels_df = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    scored_df = quality.score_quality(
        documents_df,
        labels_df.filter(~is_held_out),
        "source",
        "lang",
        max_training_rows=200,
    )
    held_out_df = scored_df.join(labels_df.filter(is_held_out), "doc_id")

    def compute_positive_rates(prediction_col: str, label) -> list[float]:
        rates_df = held_out_df.groupBy(label.alias("label")).agg(
            avg(col(prediction_col).cast("int")).alias("rate")
        )
        return values(rates_df, "rate", by="label")

    quality_fpr, quality_recall = compute_positive_rates("is_good", col("quality"))
    assert (
        scored_df.count() == documents_df.count()
        and quality_fpr < 0.15
        and quality_recall > 0.98
    )
    keep_fpr, keep_recall = compute_positive_rates(
        "keep", (col("quality") == 1) & (col("toxic") == 0)
    )
    assert keep_fpr < 0.15 and keep_recall > 0.98


def test_rejects_scrambled_texts_with_normal_structure(spark, medium_dir):
    documents_df, labels_df = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    good_df = documents_df.join(labels_df.filter("quality = 1"), "doc_id").filter(
        "n_chars > 100"
    )
    rng = random.Random(0)
    # Synthetic gibberish: replace every letter from a to z with a random consonant.
    scrambled_rows = [
        (
            -1 - n,
            re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), row.text),
            row.lang,
            row.source,
        )
        for n, row in enumerate(good_df.orderBy("doc_id").take(50))
    ]
    scored_df = quality.score_quality(
        documents_df.unionByName(table(spark, DOCUMENTS_SCHEMA, scrambled_rows)),
        labels_df,
        "source",
        "lang",
    )
    scores = values(scored_df.filter("doc_id < 0"), "quality_score", by="doc_id")
    assert len(scores) == 50 and max(scores) < 0.001


def test_marker_vocabulary_is_not_truncated(spark):
    # 12,000 synthetic three-character words stand in for toxic terms.
    toxic_text = " ".join(np.base_repr(n, 36) for n in range(2000, 14_000))
    rows = (
        [(toxic_text, True)] * 9
        + [("fine", False)] * 9
        + [(None, False), (toxic_text, None)]
    )
    examples_df = table(spark, "text string, toxic boolean", rows)
    assert len(markers.learn_markers(examples_df).words) == 12_000
    assert len(markers.learn_markers(examples_df.limit(0)).words) == 0


def test_priors_match_hierarchical_model_conditional_means_and_follow_bayes_rule(spark):
    rng = np.random.default_rng(0)
    hosts = rng.integers(0, 8, 240) ** 2 // 7
    paths = 3 * hosts + rng.integers(0, 3, 240)
    labels = (
        rng.random(240) < rng.random(8)[hosts] + rng.normal(0, 0.25, 24)[paths]
    ).astype(int)
    documents_df = table(
        spark,
        "doc_id long, text string, h long, p long",
        [(n, "same", hosts[n], paths[n]) for n in range(240)],
    )
    scored_df = quality.score_quality(
        documents_df, table(spark, LABELS_SCHEMA, list(enumerate(labels))), "h", "p"
    )

    path_stats = [
        (path // 3, (paths == path).sum(), *[labels[paths == path].sum()] * 2)
        for path in set(paths)
    ]
    hyperpriors = quality.estimate_hyperpriors(
        table(spark, "host long, n double, total double, squares double", path_stats)
    )
    host_cov = hyperpriors.between_hosts * np.equal.outer(hosts, hosts)
    path_cov = host_cov + hyperpriors.between_paths * np.equal.outer(paths, paths)
    expected = []
    for train_mask in ~np.eye(240, dtype=bool):
        covariance = path_cov[
            np.ix_(train_mask, train_mask)
        ] + hyperpriors.within_paths * np.eye(239)
        weights = np.linalg.solve(covariance, labels[train_mask] - hyperpriors.mean)
        expected.append(
            [
                hyperpriors.mean + level_cov[~train_mask][0][train_mask] @ weights
                for level_cov in (host_cov, path_cov)
            ]
        )
    actual = np.array(
        values(scored_df, "host_prior", "path_prior", "quality_score", by="doc_id")
    )
    np.testing.assert_allclose(actual[:, :2], expected, atol=1e-9)
    # Identical texts carry no signal, so the posterior equals the prior.
    np.testing.assert_allclose(actual[:, 2], actual[:, 1].clip(0.01, 0.99), atol=0.005)
    assert min(hyperpriors.between_hosts, hyperpriors.between_paths) > 0.005


def test_rejects_good_text_with_toxic_words_regardless_of_position_or_suffix(spark):
    # These nonsense words stand in for toxic terms.
    toxic_words = "grubnik zorf blatch"
    training_rows = [
        (n, f"{generate_text(n, 60)} {toxic_words if n % 4 == 0 else ''}")
        for n in range(200)
    ]
    test_texts = [
        f"{generate_text(300, 100_000)} {toxic_words}",
        f"Grubnik! {generate_text(301, 60)} ZORF, blatch.",
        generate_text(302, 100_000),
    ]
    test_texts += [
        generate_text(303, 60),
        "",
        None,
        f"{generate_text(306, 60)} grubnikish zorfs blatching",
    ]
    documents_df = table(
        spark, DOCUMENTS_SCHEMA, [*training_rows, *enumerate(test_texts, 300)]
    ).withColumn("toxic", lit("x"))
    labels = [(n, 1, int(n % 4 == 0)) for n in range(200)] + [
        (303, 1, 1),
        (303, 1, 0),
        (302, 1, 7),
        (None, 1, 1),
    ]
    scored_df = quality.score_quality(
        documents_df,
        table(spark, f"{LABELS_SCHEMA}, toxic int", labels),
        "source",
        "lang",
    )
    toxic = (True, True, False)
    clean = (True, False, True)
    blank = (False, False, False)
    actual = values(
        scored_df.filter("doc_id >= 300"), "is_good", "is_toxic", "keep", by="doc_id"
    )
    assert actual == [toxic, toxic, clean, clean, blank, blank, toxic]


def test_site_priors_distinguish_identical_texts_and_shrink_for_sparse_sites(spark):
    # Map each URL prefix to (total pages, good pages).
    sites = {
        "good.example/a": (60, 58),
        "good.example/b": (60, 54),
        "bad.example/a": (60, 3),
        "bad.example/b": (60, 5),
    }
    sites |= {
        "mixed.example/news": (60, 50),
        "mixed.example/ads": (60, 10),
        "tiny.example/a": (1, 0),
    }
    pages = [
        (site, int(n < n_good))
        for site, (n_pages, n_good) in sites.items()
        for n in range(n_pages)
    ]
    test_sites = [
        "good.example/a",
        "good.example/new",
        "new.example/a",
        "tiny.example/a",
        "bad.example/a",
    ]
    test_sites += ["mixed.example/news", "mixed.example/ads"]
    urls = [
        f"http://{site}/page" for site in [*test_sites, *(site for site, _ in pages)]
    ]
    documents_df = table(
        spark, "doc_id long, url string", list(enumerate(urls, -len(test_sites)))
    )
    documents_df = documents_df.withColumn("text", lit("same"))
    labels_df = table(
        spark, LABELS_SCHEMA, [(n, label) for n, (_, label) in enumerate(pages)]
    )

    scored_df = quality.score_quality(
        documents_df, labels_df, url_host(col("url")), url_section(col("url"))
    )
    good, new_path, new_host, tiny, bad, news, ads = values(
        scored_df.filter("doc_id < 0"), "quality_score", by="doc_id"
    )
    assert good > 0.9 > new_path > 0.55 and new_host == pytest.approx(0.5, abs=0.01)
    assert 0.45 > tiny > 0.1 > bad and news > 0.75 and ads < 0.25
    # Priors are leave-one-out, so a site's only labelled page is not penalized by its own label.
    assert (
        values(
            scored_df.filter(col("doc_id") == len(pages) - 1), "path_prior", by="doc_id"
        )[0]
        > 0.45
    )


def test_recovers_variances_from_simulated_sites(spark):
    rng, path_stats = np.random.default_rng(0), []
    for host, host_mean in enumerate(rng.normal(0.6, 0.2, 1500)):
        for path_mean in rng.normal(host_mean, 0.1, rng.integers(1, 5)):
            page_scores = rng.normal(path_mean, 0.3, rng.integers(1, 20))
            path_stats.append(
                (host, len(page_scores), page_scores.sum(), page_scores @ page_scores)
            )
    hyperpriors = quality.estimate_hyperpriors(
        table(spark, "host long, n double, total double, squares double", path_stats)
    )
    assert list(vars(hyperpriors).values()) == pytest.approx(
        [0.6, 0.04, 0.01, 0.09], rel=0.15
    )


def test_handles_edge_case_documents_and_labels(spark):
    junk_text = "### $$$ " * 30
    rows = [
        (n, junk_text if n % 2 else generate_text(n, 60), None, None) for n in range(20)
    ]
    rows += [
        (20, None),
        (21, " \n"),
        (22, generate_text(0, 200_000)),
        (23, junk_text),
        (23, junk_text),
        (None, generate_text(1, 60)),
    ]
    documents_df = table(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {name: lit("x") for name in ("host", "label", "features")}
    )
    labels = [(n, 1 - n % 2) for n in range(20)] + [
        (0, 1),
        (23, 1),
        (23, 0),
        (22, None),
        (21, 1),
        (None, 0),
        (99, 7),
    ]
    scored_df = quality.score_quality(
        documents_df, table(spark, LABELS_SCHEMA, labels), "source", "lang"
    )
    keep_by_id = dict(values(scored_df, "doc_id", "keep", by="doc_id"))
    assert scored_df.count() == len(rows)
    assert [keep_by_id[n] for n in (None, 0, 1, 20, 21, 22, 23)] == [
        True,
        True,
        False,
        False,
        False,
        True,
        False,
    ]


def test_handles_empty_labels_and_empty_documents(spark):
    documents_df = table(spark, DOCUMENTS_SCHEMA, [(1, "some text"), (2, "")])
    labels_df = table(spark, LABELS_SCHEMA, [])
    scored_df = quality.score_quality(documents_df, labels_df, "source", "lang")
    assert values(scored_df, "quality_score", "is_good", by="doc_id") == [
        (0.5, True),
        (0, False),
    ]
    assert quality.score_quality(
        documents_df.limit(0), labels_df, "source", "lang"
    ).isEmpty()
