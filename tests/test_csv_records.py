"""Tests that reading CSV files in byte ranges returns the same rows as whole-file reads."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from chargetide.sources import csv_records, schemas
from chargetide.sources.inputs import Inputs
from tests.support import assert_tables_equal, values

HEADER = ",".join(schemas.INPUTS["charging_sessions"].names)
MALFORMED_RECORD = 's,1,"two\nlines",,,2,\n'


@pytest.fixture
def parts(tmp_path):
    (folder := tmp_path / "charging_sessions.csv").mkdir()
    return folder


@pytest.fixture
def in_ranges(spark, tmp_path, monkeypatch, range_bytes):
    def read(file_filter=None):
        monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", 0)
        range_bytes(700)
        return Inputs(spark, tmp_path).table("charging_sessions", file_filter)

    return read


def make_csv_export(stations, start_id, **dialect) -> str:
    rows = [
        (n, n, station, "a,b", None, 1.5, "2025-03-24T00:00:00Z")
        for n, station in enumerate(stations, start_id)
    ]
    csv.writer(buffer := io.StringIO(), **dialect).writerows([HEADER.split(","), *rows])
    return buffer.getvalue()


def test_byte_range_read_matches_whole_file_read(spark, tmp_path, parts, in_ranges):
    # Synthetic station names designed to trip up the parser. The long one spans several ranges and resembles CSV records.
    rng = random.Random(1)
    stations = [
        "".join(rng.choices('"",\n\n é', k=rng.randint(1, 9))) for _ in range(150)
    ]
    stations[20] = "s,1,A,,,2,\n" * 200
    bare_quotes = '\n150,150,5" plug,,,2,\n151,151,"kept\r\nreturn",,,2,'
    (parts / "one.csv").write_bytes(
        (make_csv_export(stations[:80], 0, lineterminator="\n") + bare_quotes).encode()
    )
    (parts / "two.csv").write_bytes(
        make_csv_export(stations[80:], 80, quoting=csv.QUOTE_ALL).encode()
    )
    (parts / "three.csv").write_bytes(
        f'{HEADER}\r\n\r\n152,152,"plain\r\nbreak",,,2,\r\n'.encode()
    )
    (parts / "four.csv").write_text(HEADER)

    expected = Inputs(spark, tmp_path).table("charging_sessions").toArrow()
    split_df = in_ranges()
    assert values(split_df, "station_id", by="network_id") == [
        *stations,
        '5" plug',
        "kept\r\nreturn",
        "plain\nbreak",
    ]
    assert_tables_equal(split_df, expected)
    assert (
        spark.read.parquet(*split_df.inputFiles())
        .select("range_start")
        .distinct()
        .count()
        > 5
    )


def test_large_file_without_multiline_records_is_split_without_shuffle(
    parts, in_ranges, plan_of
):
    (parts / "one.csv").write_text(make_csv_export(['a "b", c'] * 100, 0))
    df = in_ranges()
    assert "Exchange" not in plan_of(df)
    assert df.select(spark_partition_id()).distinct().count() > 5
    assert values(df, "network_id", "station_id", by="network_id") == [
        (n, 'a "b", c') for n in range(100)
    ]


def test_filters_files_by_metadata(parts, in_ranges):
    (parts / "old.csv").write_text(f"{HEADER}\n{MALFORMED_RECORD}{MALFORMED_RECORD}")
    (parts / "new.csv").write_text(f"{HEADER}\n{MALFORMED_RECORD}")
    assert values(
        in_ranges(col("_metadata.file_name") == "new.csv"),
        "station_id",
        by="network_id",
    ) == ["two\nlines"]


@pytest.mark.parametrize(
    "text, complaint",
    [
        (f'{HEADER}\ns,1,"cut off\n', "ends inside a quoted value"),
        (f"{HEADER}\n{MALFORMED_RECORD}s,1,A,,,much,\n", "MALFORMED_RECORD"),
        (",".join(reversed(HEADER.split(","))), "different headers"),
    ],
    ids=["open quote", "text for a number", "other header"],
)
def test_malformed_part_file_raises(parts, in_ranges, text, complaint):
    (parts / "good.csv").write_text(f"{HEADER}\n{MALFORMED_RECORD}")
    (parts / "damaged.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        in_ranges().collect()
