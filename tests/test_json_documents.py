"""Tests for reading JSON documents in byte ranges. All records and corruptions are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, substring_index

from chargetide import cli
from chargetide.plans import ingest
from chargetide.sources import json_documents, session_files
from tests.support import assert_tables_equal, table, values
from tests.test_sources import RECORD, write_files, read_quarantined_files

EDGE_CASE_STRINGS = [
    '"',
    "\\",
    '\\"',
    ",",
    '",',
    "\\,",
    "]",
    "}]",
    "[{",
    '"sessions":[',
    "\n",
    "é😀",
    "a",
    ":",
]


def make_random_document(rng: random.Random) -> str:
    def make_text():
        return "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randint(0, 5)))

    def make_value(depth):
        children = [
            make_value(depth - 1) for _ in range(rng.randint(0, 4) if depth else 0)
        ]
        return rng.choice(
            [
                None,
                1.5,
                make_text(),
                children,
                {make_text(): value for value in children},
                {"sessions": children},
            ]
        )

    def make_records():
        valid_records = (
            RECORD | {"sessionID": make_text(), "extra": make_value(2)}
            for _ in range(rng.randint(0, 6))
        )
        return [
            record if rng.random() < 0.7 else make_value(2) for record in valid_records
        ]

    dump_options = {"indent": rng.choice([None, 1]), "ensure_ascii": rng.random() < 0.5}
    if rng.random() < 0.3:
        return json.dumps(make_records(), **dump_options)
    keys = rng.choices(["sessions", "sessions", "", make_text()], k=rng.randint(1, 4))
    members = (
        (key, make_records() if rng.random() < 0.6 else make_value(3)) for key in keys
    )
    return (
        " {"
        + ",".join(
            f"{json.dumps(key)} : {json.dumps(value, **dump_options)}"
            for key, value in members
        )
        + "}\n"
    )


def corrupt_document(rng: random.Random, document: str) -> str:
    pos = rng.choice(
        [i for i, character in enumerate(document) if character in '[]{},:"']
    )
    swapped = document[pos].translate(str.maketrans('[]{},:"', "{}[]:,'"))
    return (
        document[:pos]
        + rng.choice([swapped, "", document[pos] * 2, ","])
        + document[pos + 1 :]
    )


def shape_and_records(document: str) -> tuple[str, int]:
    try:
        value = json.loads(document)
    except ValueError:
        return "unreadable", 0
    if isinstance(value, dict):
        return (
            ("wrapped", len(value["sessions"]))
            if isinstance(value.get("sessions"), list)
            else ("no_sessions", 0)
        )
    return ("array", len(value)) if isinstance(value, list) else ("unreadable", 0)


@pytest.mark.parametrize("commas", [1, 4])
def test_chunked_parsing_matches_whole_file_parsing(
    spark, tmp_path, monkeypatch, commas
):
    monkeypatch.setattr(json_documents, "_COMMAS_PER_CHUNK", commas)
    rng = random.Random(commas)
    documents = [make_random_document(rng) for _ in range(120)]
    documents += [corrupt_document(rng, document) for document in documents]
    documents += [
        "[1,2],",
        "\ufeff[1,2]",
        "[1,2,]",
        "[1,,2]",
        "[1,2],[3,4]",
        '[1,2],"a":[3,4]',
        '[1,2]},{"a":[3,4]',
    ]
    documents += [
        '{"a":[1,2,"b":3,"c":4},"sessions":[1]}',
        '{"a":{"b":3,"c":4,5,6],"sessions":[1]}',
        "[1,2",
        '"a,b"',
    ]
    documents += [
        '{"sessions":[1,2],"sess\\u0069ons":[3,4,5]}',
        '{"sessions":"[1,2]"}',
        "{}",
        "[]",
        "null",
        " ",
        ",",
    ]
    folder = write_files(
        tmp_path, {str(file_id): document for file_id, document in enumerate(documents)}
    )

    chunked_df = session_files.parse_chunks(json_documents.read_chunks(spark, [folder]))
    chunked_df = chunked_df.withColumn(
        "file_id", substring_index("file_path", "/", -1).cast("long")
    ).drop("file_path")
    whole_file_df = session_files.parse_files(
        table(spark, "file_id long, body string", list(enumerate(documents)))
    )
    assert_tables_equal(chunked_df.select(whole_file_df.columns), whole_file_df)
    counts_df = chunked_df.groupBy("file_id", "shape").agg(
        count("record_no").alias("records")
    )
    expected = list(map(shape_and_records, documents))
    assert values(counts_df, "shape", "records", by="file_id") == expected
    assert {shape for shape, _ in expected} == {
        "array",
        "wrapped",
        "no_sessions",
        "unreadable",
    }


def test_large_documents_are_scanned_and_parsed_in_parallel(
    spark, tmp_path, range_bytes, crowded
):
    records = [
        RECORD | {"sessionID": f'"],[{n}\\', "kWhDelivered": n} if n % 100 else None
        for n in range(1, 4001)
    ]
    json_array = json.dumps(records, indent=2)
    exports = {
        "an array+.json": json_array,
        "wrapped": json.dumps({"sessions": records}),
        "truncated.json": json_array[:-1],
    }
    folder = write_files(tmp_path / "in", exports)
    output = tmp_path / "out"
    range_bytes("50k")
    assert (
        cli.main(["read_session_export", f"--export={folder}", f"--output={output}"])
        == 0
    )

    sessions_df = spark.read.parquet(str(output / "results" / "read_session_export"))
    expected = [
        (n, record["sessionID"], n) for n, record in enumerate(records, 1) if record
    ]
    actual = values(
        sessions_df,
        "export_name",
        "record_no",
        "session_id",
        "kwh",
        by=["export_name", "record_no"],
    )
    assert actual == [
        (name, *row) for name in ("an array+", "wrapped") for row in expected
    ]
    assert (
        read_quarantined_files(spark, output, "session_exports").count(
            ("truncated.json", "unreadable")
        )
        == 1
    )

    chunks_df = json_documents.read_chunks(spark, [f"{folder}/wrapped"])
    num_ranges, max_chunk_bytes = chunks_df.agg(
        count_distinct("range_start"), F.max("bytes")
    ).first()
    assert (
        num_ranges > 10
        and max_chunk_bytes < 10_000
        and len(sessions_df.inputFiles()) > 1
    )


def test_session_file_ingestion_is_independent_of_large_file_threshold(
    spark, tmp_path, monkeypatch
):
    json_array = json.dumps([RECORD, None] * 300)
    files = {
        "a.json": json_array,
        "b.json": json_array.replace("A", "B", 1),
        "c.json": json_array,
        "d.json": json_array[1:],
    }
    files = {
        f"session_files/7/{name}": text
        for name, text in (files | {"e.json": "[]"}).items()
    }
    folder = write_files(tmp_path, files | {"session_files/acme/f.json": json_array})
    expected = [
        job(spark, folder).toArrow()
        for job in (ingest.session_file_audit, ingest.read_session_files)
    ]
    monkeypatch.setattr(session_files, "LARGE_FILE_BYTES", 100)
    assert_tables_equal(ingest.session_file_audit(spark, folder), expected[0])
    assert_tables_equal(ingest.read_session_files(spark, folder), expected[1])
    assert expected[0].sort_by("file_id")["is_resent"].to_pylist() == [
        False,
        False,
        True,
        False,
        False,
        False,
    ]


def test_chunks_are_assembled_without_shuffle(
    spark, tmp_path, range_bytes, plan_of, monkeypatch
):
    document = json.dumps([RECORD] * 500)
    plans = []
    original_store = json_documents._stored_wide
    monkeypatch.setattr(
        json_documents,
        "_stored_wide",
        lambda df: plans.append(plan_of(df)) or original_store(df),
    )
    range_bytes("20k")
    chunks_df = json_documents.read_chunks(
        spark, [write_files(tmp_path, {"a.json": document})]
    )
    assert (
        "".join(values(chunks_df, "text", by=["range_start", "part"])) == f"{document},"
    )
    assert "Exchange" not in plans[0] and "Aggregate" not in plans[0]
