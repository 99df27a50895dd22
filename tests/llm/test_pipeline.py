"""Tests for the five pipeline stages, using synthetic documents that target each stage."""

import hashlib

from pyspark.sql.functions import lit

import corpus_pipeline
from chargetide.llm.packing import assemble_sequences
from tests.llm.corpus import DOCUMENTS_SCHEMA, replace_random_words, generate_text
from tests.support import table, values


def write_corpus_inputs(spark, input_dir, documents_df, benchmark_items) -> str:
    documents_df.write.parquet(str(input_dir / "documents.parquet"))
    table(spark, "item_id long, text string", benchmark_items).write.parquet(
        str(input_dir / "benchmark.parquet")
    )
    return str(input_dir)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    menu = generate_text(90, 6)
    benchmark_text = generate_text(91, 30)
    clean_rows = [
        (n, f"{menu}\n{generate_text(n, 200, lang)}", lang, "site")
        for n, lang in enumerate(["aa", "bb"] * 5)
    ]
    clean_rows += [(10, generate_text(10, 50_000), None, None)]
    dropped_by_stage = [
        [
            (20, None, "aa", "site"),
            (21, "", "aa", "site"),
            (22, "1 2 3"),
            (23, "совсем другой язык"),
        ],
        [(30, f"{menu}\n", "aa", "site")],
        [
            (40, generate_text(0, 200)),
            (41, replace_random_words(generate_text(2, 200), 0, 3)),
            clean_rows[4],
            (None, generate_text(42, 80)),
        ],
        [(50, f"{generate_text(50, 100)} {benchmark_text} {generate_text(51, 100)}")],
    ]
    # Exact duplicates: a third of the corpus is one article, crawled repeatedly from the same site.
    dropped_by_stage[2] += [(100 + n, *clean_rows[6][1:]) for n in range(11)]
    # Near-duplicates: another article has a different footer on each crawl.
    dropped_by_stage[2] += [
        (200 + n, f"{clean_rows[8][1]}\nfetched at {n}", "aa", "site") for n in range(6)
    ]
    extra_columns = {
        name: lit(name)
        for name in ("score", "row", "n_lines", "place", "contaminated", "length")
    }
    documents_df = table(
        spark, DOCUMENTS_SCHEMA, clean_rows + sum(dropped_by_stage, [])
    ).withColumns(extra_columns)
    input_dir = write_corpus_inputs(
        spark, tmp_path, documents_df, [(1, benchmark_text)]
    )
    packed_df = corpus_pipeline.run(spark, input_dir, str(tmp_path / "out"))

    for n_completed, (name, _) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        expected_ids = sorted(
            (row[0] for row in clean_rows + sum(dropped_by_stage[n_completed:], [])),
            key=lambda n: -1 if n is None else n,
        )
        assert stage_df.dtypes == documents_df.dtypes
        assert values(stage_df, "doc_id", *extra_columns, by="doc_id") == [
            (doc_id, *extra_columns) for doc_id in expected_ids
        ], name
    first, *_, recrawled, _, last = values(
        stage_df, "text", "n_chars", "lang", by="doc_id"
    )
    assert (
        first == (generate_text(0, 200), len(generate_text(0, 200)), "aa")
        and last[2] == "aa"
        and recrawled[0] == generate_text(8, 200)
    )
    assert values(packed_df.filter("piece = 0"), "doc_id", by="doc_id") == list(
        range(11)
    )


def test_language_filter_drops_ties_and_keeps_texts_with_letters_when_unlabelled(spark):
    rows = [
        (1, generate_text(0, 300), "aa"),
        (2, generate_text(0, 300), "twin"),
        (3, generate_text(1, 300, "bb"), "bb"),
        (4, "12"),
        (5, None),
    ]
    documents_df = table(spark, DOCUMENTS_SCHEMA, rows)
    assert values(
        corpus_pipeline.keep_known_languages(spark, documents_df, ""),
        "doc_id",
        by="doc_id",
    ) == [3]
    unlabelled_df = documents_df.withColumn("lang", lit(None).cast("string"))
    assert values(
        corpus_pipeline.keep_known_languages(spark, unlabelled_df, ""),
        "doc_id",
        by="doc_id",
    ) == [1, 2, 3]


def test_downstream_stages_handle_null_texts_empty_texts_and_duplicate_ids(
    spark, tmp_path
):
    benchmark_text = generate_text(1, 30)
    other_text = generate_text(2, 30)
    documents_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, None), (2, ""), (3, " \n"), (4, benchmark_text), (4, other_text)],
    )
    input_dir = write_corpus_inputs(
        spark, tmp_path, documents_df, [(1, benchmark_text)]
    )

    def run_stage(stage, *columns):
        return values(
            stage(spark, documents_df, input_dir),
            "doc_id",
            *columns,
            by=["doc_id", *columns],
        )

    assert run_stage(corpus_pipeline.strip_boilerplate, "text") == sorted(
        [(4, benchmark_text), (4, other_text)]
    )
    max_hash_text = max(
        benchmark_text,
        other_text,
        key=lambda text: hashlib.sha256(text.encode()).digest(),
    )
    assert run_stage(corpus_pipeline.drop_near_duplicates, "text") == [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, max_hash_text),
    ]
    assert run_stage(corpus_pipeline.drop_contaminated) == [1, 2, 3]
    *blank_rows, first, second = run_stage(corpus_pipeline.pack_sequences, "length")
    assert (
        blank_rows == [(1, 1), (2, 1), (3, 1)]
        and first[0] == second[0] == 4
        and first[1] > 30
    )


def test_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus_inputs(spark, tmp_path, table(spark, DOCUMENTS_SCHEMA, []), []),
    )
    assert packed_df.isEmpty() and assemble_sequences(packed_df).isEmpty()
