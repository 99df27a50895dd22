"""Tests for boilerplate line removal."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from chargetide.llm import jobs, line_dedup
from chargetide.llm.line_dedup import remove_boilerplate
from chargetide.llm.tables import url_host
from tests.llm.corpus import replace_random_words, run_duckdb_query, generate_text
from tests.support import assert_tables_equal, table, values

PAGES_SCHEMA = "doc_id long, source string, text string"


@pytest.fixture(params=["cleaned in place", "shuffled"])
def either_plan(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(line_dedup, "_LINES_PER_LARGE_SITE", 0)


def test_removes_line_only_from_sites_where_it_exceeds_max_ratio(spark, either_plan):
    rows = [
        (0, "a", "menu\nown\n\nhalf"),
        (1, "a", " menu\r\n\nhalf\nmenu"),
        (2, "a", "menu"),
        (3, "a", None),
    ]
    rows += [
        (4, "b", "menu\nmenu\nmenu"),
        (5, "b", "other"),
        (6, "b", ""),
        (7, "c", "menu"),
    ]
    cleaned_df = remove_boilerplate(
        table(spark, PAGES_SCHEMA, rows), max_ratio=0.5, min_pages=2
    )
    assert values(cleaned_df, "text", "n_lines", "lines_removed", by="doc_id") == [
        ("own\n\nhalf", 4, 1),
        ("\nhalf", 4, 2),
        ("", 1, 1),
        (None, 0, 0),
        ("menu\nmenu\nmenu", 3, 0),
        ("other", 1, 0),
        ("", 1, 0),
        ("menu", 1, 0),
    ]


def test_handles_null_keys_duplicate_rows_long_pages_and_column_collisions(
    spark, either_plan
):
    long_page = "\n".join(f"top\nline {n}" for n in range(50_000))
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(None, None, "top\nx"), (None, None, "top\nx"), (1, None, long_page)],
    )
    extra_columns = {
        name: lit(name) for name in ("row", "site", "page", "lines", "a.b", "n_lines")
    }
    cleaned_df = remove_boilerplate(
        pages_df.withColumns(extra_columns), max_ratio=0.9, min_pages=3
    )
    assert cleaned_df.columns == [*pages_df.columns, *extra_columns, "lines_removed"]
    assert values(cleaned_df, "text", "site", "n_lines", by="doc_id") == [
        ("x", "site", 2),
        ("x", "site", 2),
        (long_page.replace("top\n", ""), "site", 100_000),
    ]
    assert remove_boilerplate(pages_df.limit(0)).isEmpty()


def test_duplicate_pages_can_count_once_in_ratio_numerator_and_denominator(
    spark, either_plan
):
    texts = ["article\nits end"] * 20 + [
        "menu\nfirst",
        "menu\nsecond",
        "menu\nsecond",
        "menu\nthird",
        None,
        None,
    ]
    pages_df = table(
        spark, PAGES_SCHEMA, [(n, "a", text) for n, text in enumerate(texts)]
    )
    cleaned_df = remove_boilerplate(
        pages_df, max_ratio=0.5, min_pages=2, copies_count_once=True
    )
    assert values(cleaned_df, "text", by="doc_id") == [
        *texts[:20],
        "first",
        "second",
        "second",
        "third",
        None,
        None,
    ]


def test_random_pages_match_reference_implementation(spark, either_plan):
    rng = random.Random(0)
    line_pool = [
        "",
        " ",
        *(f"{pad}line {n}{pad}" for n in range(25) for pad in ("", " ", "\r")),
    ]
    sites = [
        site
        for site, n_pages in enumerate([2, 3, 8, 20, 20, 40])
        for _ in range(n_pages)
    ]
    pages = [(site, rng.choices(line_pool, k=rng.randint(1, 14))) for site in sites]
    counts = Counter(
        (site, line)
        for site, lines in pages
        for line in {line.strip() for line in lines} - {""}
    )
    removed = {
        key
        for key, count in counts.items()
        if count >= 3 and 4 * count > sites.count(key[0])
    }
    expected = [
        "\n".join(line for line in lines if (site, line.strip()) not in removed)
        for site, lines in pages
    ]
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(n, str(site), "\n".join(lines)) for n, (site, lines) in enumerate(pages)],
    )
    assert (
        values(
            remove_boilerplate(pages_df, max_ratio=0.25, min_pages=3),
            "text",
            by="doc_id",
        )
        == expected
    )
    assert any(
        4 * count == sites.count(site) > 12 for (site, _), count in counts.items()
    )


def test_removes_menu_but_preserves_article_in_near_duplicates(spark):
    def generate_article(seed: int, n_lines: int = 8) -> str:
        return "\n".join(generate_text(100 * seed + n, 30) for n in range(n_lines))

    def perturb_lines(text: str, seed: int) -> str:
        lines = text.split("\n")
        return "\n".join(
            replace_random_words(line, 10 * seed + n, (seed + n) % 2)
            for n, line in enumerate(lines)
        )

    articles = [generate_article(n) for n in range(1, 13)]
    texts_by_site = {
        "few fetches": articles
        + [f"{generate_article(0)}\nfetched at {n}" for n in range(6)],
        "mostly fetches": articles
        + [f"{generate_article(0)}\nfetched at {n}" for n in range(100)],
        "edits in half of all lines": articles
        + [perturb_lines(generate_article(0), n) for n in range(30)],
        "every article fetched often": [
            f"{text}\nfetched at {n} {text[:20]!r}"
            for text in articles
            for n in range(6)
        ],
        "more menu than article": [generate_text(n, 20) for n in range(30)],
    }
    pages = [(site, text) for site, texts in texts_by_site.items() for text in texts]
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [
            (n, site, f"{generate_text(99, 30, 'bb')}\n{text}")
            for n, (site, text) in enumerate(pages)
        ],
    )
    assert (
        values(
            remove_boilerplate(pages_df, copies_count_once=True),
            "source",
            "text",
            by="doc_id",
        )
        == pages
    )


def test_supports_url_host_as_site_key(spark):
    urls = [
        "http://www.A.example/x",
        "https://a.example:8080/y?z",
        "http://b.example/",
        "no url",
    ]
    pages_df = table(
        spark,
        "doc_id long, url string, text string",
        [(n, url, f"nav\n{n}") for n, url in enumerate(urls)],
    )
    cleaned_df = remove_boilerplate(pages_df, url_host(col("url")), min_pages=2)
    assert values(cleaned_df, "text", by="doc_id") == ["0", "1", "nav\n2", "nav\n3"]


def test_job_matches_reference_sql(spark, medium_dir):
    cleaned_df = jobs.documents_without_boilerplate(spark, medium_dir)
    assert_tables_equal(
        cleaned_df,
        run_duckdb_query(
            medium_dir, "documents", jobs.DOCUMENTS_WITHOUT_BOILERPLATE_SQL
        ),
    )
    assert not cleaned_df.filter("lines_removed > 0").isEmpty()
