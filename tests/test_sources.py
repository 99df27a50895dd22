"""Tests for reading raw files and input folders, and for writing tables."""

import json
import os
from datetime import UTC, datetime
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring_index

from chargetide import cli
from chargetide.plans import base, ingest, outputs
from chargetide.sources import schemas, session_files
from chargetide.sources.inputs import Inputs, Locations
from chargetide.sources.storage import (
    Folder,
    MissingInputError,
    materialize,
    scratch,
    get_checkpoint_folder,
)
from chargetide.sources.versioned import UpsertTable
from tests.support import (
    utc_timestamp,
    base_rows,
    write_part_file,
    create_input_folder,
    table,
    values,
)

RECORD = {
    "sessionID": "s",
    "stationID": "A",
    "connectionTime": "2025-03-24T00:10:00Z",
    "disconnectTime": None,
    "kWhDelivered": 2,
}


def record_without_field(name):
    return {key: value for key, value in RECORD.items() if key != name}


def make_session_files_df(spark, bodies):
    return table(
        spark,
        "session_files",
        [(file_id, 1, body, utc_timestamp()) for file_id, body in enumerate(bodies)],
    )


def write_files(folder, files):
    """Write each file, setting modification times so that arrival order matches the order listed."""
    for mtime, (name, text) in enumerate(files.items(), 1):
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        os.utime(path, (mtime, mtime))
    return str(folder)


def read_quarantined_files(spark, output_dir, name):
    rejected_df = spark.read.parquet(str(output_dir / "quarantine" / name))
    return values(
        rejected_df.withColumn("file", substring_index("file_path", "/", -1)),
        "file",
        "problem",
        by="file",
    )


def test_each_record_is_valid_or_has_rejection_reason(spark):
    # The records and their errors are synthetic test data.
    cases = [
        (RECORD, None),
        (None, "not_an_object"),
        (7, "not_an_object"),
        ([RECORD], "not_an_object"),
        (json.dumps(RECORD), "not_an_object"),
        (RECORD | {"sessionID": 5}, "bad_session_id"),
        (record_without_field("sessionID") | {"sessionid": "s"}, "bad_session_id"),
        (record_without_field("connectionTime"), "bad_connection_time"),
        (RECORD | {"connectionTime": 1728329198}, "bad_connection_time"),
        (RECORD | {"disconnectTime": "pending"}, "bad_disconnect_time"),
        (RECORD | {"kWhDelivered": True}, "bad_energy"),
        (RECORD | {"kWhDelivered": "NaN"}, "bad_energy"),
        (RECORD | {"kWhDelivered": None}, "bad_energy"),
        (
            RECORD
            | {"kWhDelivered": "5.5", "stationID": 12, "extra": {"sessionID": 1}},
            None,
        ),
        (
            record_without_field("stationID")
            | {"sessionID": "", "connectionTime": None},
            None,
        ),
    ]
    parsed_df = session_files.parse_files(
        make_session_files_df(
            spark, [json.dumps([record for record, _ in cases], indent=1)]
        )
    )
    assert values(parsed_df, "problem", by="record_no") == [
        problem for _, problem in cases
    ]
    rejected = dict(
        values(
            session_files.get_rejected_records(parsed_df),
            "record_no",
            "record",
            by="record_no",
        )
    )
    assert json.loads(rejected[10]) == RECORD | {"disconnectTime": "pending"}
    valid = values(
        session_files.good_records(parsed_df),
        "record_no",
        "session_id",
        "station_id",
        "kwh",
        by="record_no",
    )
    assert valid == [
        (1, "s", "A", 2.0),
        (14, "s", "unknown", 5.5),
        (15, "", "unknown", 2.0),
    ]


def test_audit_detects_json_shape_and_duplicate_files(spark):
    # The truncated and otherwise malformed bodies are synthetic test data.
    json_array = json.dumps([RECORD, None])
    expected = [
        (json_array, "array", 2, 1, False),
        (f'{{"sessions": 1, "sessions": {json_array}}}', "wrapped", 2, 1, False),
        ("[]", "array", 0, 0, False),
        (json.dumps({"sessions": json_array}), "no_sessions", 0, 0, False),
        (f'{{"Sessions": {json_array}}}', "no_sessions", 0, 0, False),
        *(
            (body, "unreadable", 0, 0, False)
            for body in (
                None,
                None,
                "",
                "12",
                '"[]"',
                json_array[:-1],
                json_array + "]",
            )
        ),
        (json_array, "array", 2, 1, True),
        ("", "unreadable", 0, 0, True),
    ]
    files_df = make_session_files_df(spark, [row[0] for row in expected])
    audit_df = session_files.audit(files_df, session_files.parse_files(files_df))
    actual = values(
        audit_df, "shape", "all_records", "good_records", "is_resent", by="file_id"
    )
    assert actual == [row[1:] for row in expected]


def test_large_session_file_is_fully_parsed_across_partitions(spark):
    body = json.dumps(
        [RECORD | {"kWhDelivered": record_no} for record_no in range(1, 10_001)]
    )
    sessions_df = session_files.good_records(
        session_files.parse_files(make_session_files_df(spark, [body]))
    )
    assert sessions_df.filter("kwh = record_no").count() == 10_000
    assert sessions_df.selectExpr("spark_partition_id()").distinct().count() == 8


def test_matrix_cells_are_parsed_using_per_file_headers(spark, tmp_path):
    # The ragged and malformed lines are synthetic test data.
    ragged_csv = "\ufefftick, 7 ,note,8\r\n1,2.5,x,1e1,99\r\n\r\ntick,7,note,8\r\n 2 , NaN \r\nx3,1,1,1\n1,-1,,1e999"
    bodies = [ragged_csv, "9,8\n5,6\n", "tick,7\n", "", None, "1;2\n3;4"]
    folder = create_input_folder(
        tmp_path,
        matrix_files=[
            (n, 1, "volume", body, utc_timestamp()) for n, body in enumerate(bodies)
        ],
    )
    columns = ["file_id", "tick", "zone_id", "reading"]
    assert values(
        ingest.read_zone_matrices(spark, folder, folder), *columns, by=columns
    ) == [
        (0, 1, 7, -1.0),
        (0, 1, 7, 2.5),
        (0, 1, 8, None),
        (0, 1, 8, 10.0),
        (0, 2, 7, None),
        (0, 2, 8, None),
        (1, 5, 8, 6.0),
    ]
    rejected_df = spark.read.parquet(f"{folder}/quarantine/matrix_files")
    assert values(
        rejected_df, "file_id", "line_no", "problem", by=["file_id", "line_no"]
    ) == [
        (0, 4, "no_tick"),
        (0, 6, "no_tick"),
        (3, 1, "no_zones"),
        (4, 1, "no_zones"),
        (5, 1, "no_zones"),
        (5, 2, "no_tick"),
    ]


def make_large_matrix_csv():
    zones, ticks = range(100), range(3000)
    lines = (
        [["tick", *zones]]
        + [[tick, *(tick + zone for zone in zones)] for tick in ticks]
        + [["the end"]]
    )
    return "\n".join(",".join(map(str, line)) for line in lines)


def test_large_matrix_body_is_fully_parsed_across_partitions(spark, tmp_path):
    folder = create_input_folder(
        tmp_path,
        matrix_files=[(1, 1, "volume", make_large_matrix_csv(), utc_timestamp())],
    )
    cells_df = ingest.read_zone_matrices(spark, folder)
    assert cells_df.filter("reading = tick + zone_id").count() == 300_000
    assert len(cells_df.inputFiles()) == spark.sparkContext.defaultParallelism


def test_large_matrix_file_is_scanned_once_across_partitions(
    spark, tmp_path, monkeypatch, capsys
):
    folder = write_files(
        tmp_path, {"matrix_files/1/volume.csv": make_large_matrix_csv()}
    )
    partitions_per_scan = []
    write_parquet = Folder.write_parquet

    def record_text_scans(self, rows, name):
        rows.explain()
        partitions_per_scan.extend(
            rows.rdd.getNumPartitions()
            for _ in range(capsys.readouterr().out.count("FileScan text"))
        )
        return write_parquet(self, rows, name)

    monkeypatch.setattr(Folder, "write_parquet", record_text_scans)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        cells_df = ingest.read_zone_matrices(spark, folder, str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(partitions_per_scan) == 1 and partitions_per_scan[0] > 5
    assert cells_df.filter("reading = tick + zone_id").count() == 300_000
    assert (
        spark.read.parquet(str(tmp_path / "out/quarantine/matrix_files"))
        .first()
        .line_no
        == 3002
    )


def test_file_ids_follow_arrival_order_and_json_lines_get_record_numbers(
    spark, tmp_path
):
    document = json.dumps([RECORD])
    lines = f"\n{json.dumps(RECORD)}\nnull\n{json.dumps(RECORD)}\n"
    files = {
        "z.json": document,
        "y.jsonl": lines,
        "x.json": document,
        "w.jsonl": lines,
        "v.jsonl": lines + lines,
    }
    folder = write_files(
        tmp_path, {f"session_files/{name}": text for name, text in files.items()}
    )
    assert sorted(ingest.session_file_audit(spark, folder).collect()) == [
        (1, 0, "array", 1, 1, 0, 0, False),
        (2, 0, "lines", 3, 2, 1, 0, False),
        (3, 0, "array", 1, 1, 0, 0, True),
        (4, 0, "lines", 3, 2, 1, 0, True),
        (5, 0, "lines", 6, 4, 2, 0, False),
    ]
    records_df = ingest.read_session_files(spark, folder).filter("file_id = 5")
    assert values(records_df, "record_no", by="record_no") == [1, 3, 4, 6]


def test_base_is_built_from_raw_files(spark, tmp_path):
    # The malformed JSON is synthetic test data.
    files = {
        "time_index.csv": "month,day,year,hour,minute,second\n3,24,2025,0,0,0\n3,24,2025,0,5,0\n",
        "charging_zones.csv": "num,grid,count,fast_count,area,CBD,dynamic_pricing\n1,7,10,2,0.5,1,0\n",
        "session_files/42/week 1.json": json.dumps({"sessions": [RECORD]}, indent=2),
        "session_files/42/b.jsonl": f"{json.dumps(RECORD)}\n\n{{broken\n{json.dumps(RECORD)}\n",
        "session_files/42/c.json": "[{",
        "session_files/42/d.xlsx": "?",
        "session_files/acme/e.json": json.dumps([RECORD]),
        "matrix_files/volt/volume.csv": "timestamp,7\n1,99\n",
        "matrix_files/42/Occupancy.CSV": "timestamp,7\n1,9\n2,4\n",
        "matrix_files/42/march/2025_volume.csv": "timestamp,7\n1,10\n2,20\n",
        "matrix_files/42/occupancy_corrected.csv": "timestamp,7\n1,2\n",
        "matrix_files/42/price.csv": "timestamp,7\n1,99\n",
    }
    (row,) = base.rebuild_base_from_files(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    ).collect()
    assert (
        row.network_id,
        row.sessions_count,
        row.total_kwh,
        row.mean_utilization,
    ) == (42, 3, 6.0, 0.3)
    assert (
        row.total_volume,
        row.rolling_3h_volume,
        row.occupancy_density,
        row.cbd,
    ) == (30.0, 12.5, 6.0, 1)
    assert read_quarantined_files(spark, tmp_path / "out", "session_files") == [
        ("b.jsonl", "not_an_object"),
        ("c.json", "unreadable"),
        ("d.xlsx", "unknown_kind"),
        ("e.json", "unknown_network"),
    ]
    expected_quarantined = [
        ("price.csv", "unknown_kind"),
        ("volume.csv", "unknown_network"),
    ]
    assert (
        read_quarantined_files(spark, tmp_path / "out", "matrix_files")
        == expected_quarantined
    )


def test_inputs_support_flat_layout_and_path_overrides(spark, tmp_path):
    files = {
        "zones/time.csv": "month,day,year,hour,minute,second\n3,24,2025,0,0,0\n",
        "zones/information.csv": "num,grid,count,fast_count,area,CBD,dynamic_pricing\n1,7,10,2,0.5,1,0\n",
        "zones/occupancy.csv": "timestamp,7\n1,9\n",
        "zones/volume.csv": "timestamp,7\n1,10\n",
        "else where/export.json": json.dumps([RECORD]),
        "else where/load.txt": "timestamp,7\n1,25\n",
    }
    folder = write_files(tmp_path, files)
    assert set(
        Inputs(spark, f"{folder}/zones")
        .delivered("matrix_files", ("occupancy", "volume"))
        .values()
    ) == {
        "occupancy",
        "volume",
    }
    path_args = [
        f"--path=session_files={folder}/else where/export.json",
        f"--path=volume={folder}/else where/load.txt",
    ]
    assert (
        cli.main(
            [
                "rebuild_base_from_files",
                f"--input={folder}/zones",
                f"--output={folder}/out",
                *path_args,
            ]
        )
        == 0
    )
    (row,) = outputs.read_base(Folder(spark, f"{folder}/out")).collect()
    assert (
        row.network_id,
        row.sessions_count,
        row.mean_utilization,
        row.total_volume,
    ) == (0, 1, 0.9, 25)
    with pytest.raises(ValueError, match="no input named zones"):
        Locations(folder, {"zones": "anywhere"})


def test_csv_supports_quoted_multiline_fields(spark, tmp_path):
    header = ",".join(schemas.INPUTS["charging_sessions"].names)
    write_files(
        tmp_path,
        {
            "charging_sessions.csv": f'{header}\r\ns,1,"two\n""lines""",,,2,2025-03-24T00:00:00Z\r\n'
        },
    )
    assert values(
        ingest.convert_sessions(spark, str(tmp_path)), "station_id", "kwh", by="kwh"
    ) == [('two\n"lines"', 2)]


def test_missing_input_error_includes_input_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="charging_sessions"):
        base.analytical_base(spark, str(tmp_path))


def test_csv_input_requires_schema_columns(spark, tmp_path):
    (tmp_path / "networks.csv").write_text("network_id,alpha\n1,2\n")
    with pytest.raises(ValueError, match="epsilon"):
        Inputs(spark, tmp_path).table("networks")


def test_csv_part_files_with_mismatched_headers_raise(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t/one.csv").write_text("alpha,beta\n1,2\n")
    (tmp_path / "t/two.csv").write_text("beta,alpha\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        Folder(spark, tmp_path).read_csv(
            "t", schemas.OUTCOMES, optional=schemas.OUTCOMES.names
        ).collect()


def test_conversion_is_lossless_and_reruns_only_without_success_marker(spark, tmp_path):
    edge_case_row = (
        "",
        1,
        ' a "b",\nç ',
        "0001-01-01T00:00:00.000001Z",
        "junk",
        float("nan"),
        utc_timestamp(),
    )
    input_dir = create_input_folder(
        tmp_path / "in",
        charging_sessions=[
            edge_case_row,
            (None, 1, "A", None, None, 1.0, utc_timestamp()),
        ],
    )
    output_dir = tmp_path / "out"
    (row,) = values(
        ingest.convert_sessions(spark, input_dir, str(output_dir)),
        *schemas.SESSIONS.names,
        by="kwh",
    )
    assert row == (
        1,
        "",
        ' a "b",\nç ',
        datetime(1, 1, 1, 0, 0, 0, 1, tzinfo=UTC),
        None,
        0.0,
    )

    write_part_file(
        input_dir,
        "charging_sessions",
        [("later", 1, None, None, None, -1.5, utc_timestamp())],
    )
    assert ingest.convert_sessions(spark, input_dir, str(output_dir)).count() == 1
    (output_dir / outputs.SESSIONS / "_SUCCESS").unlink()
    rerun_df = ingest.convert_sessions(spark, input_dir, str(output_dir))
    assert values(rerun_df, "station_id", "kwh", by="kwh")[0] == ("unknown", -1.5)


def test_invalid_times_are_dropped_and_reported(spark, tmp_path):
    valid_rows = [(1, 2024, 10, 6, 2, 30, 59), (2, 1, 1, 1, 0, 0, 0)]
    invalid_rows = [
        (3, 2025, 2, 29, 0, 0, 0),
        (4, 2025, 1, 1, 24, 0, 0),
        (5, 2025, 1, 1, 0, 0, 60),
        (6, 0, 1, 1, 0, 0, 0),
    ]
    calendar_df = ingest.tick_calendar(
        spark,
        create_input_folder(tmp_path / "in", time_index=valid_rows + invalid_rows),
        str(tmp_path),
    )
    assert values(calendar_df, *calendar_df.columns, by="tick") == [
        (1, datetime(2024, 10, 6, 2, 30, 59), datetime(2024, 10, 6, 2), 2, 6, 1),
        (2, datetime(1, 1, 1), datetime(1, 1, 1), 0, 0, 0),
    ]
    report_df = Folder(spark, tmp_path).read_csv(
        "reports/impossible_times", schemas.INPUTS["time_index"]
    )
    assert values(report_df, "tick", by="tick") == [3, 4, 5, 6]


def test_write_base_overwrites_and_preserves_float_precision(spark, tmp_path):
    output = Folder(spark, tmp_path)
    outputs.write_base(output, table(spark, schemas.BASE, base_rows([0.5] * 9)))
    rows = base_rows([0.1 + 0.2, None, 5e-324], total_volume=1.7976931348623157e308)
    outputs.write_base(output, table(spark, schemas.BASE, rows))
    assert outputs.read_base(output).orderBy("time_step").toArrow().to_pylist() == rows


def test_table_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "base").mkdir()
    for name in ("base/notes.txt", "outcomes"):
        (tmp_path / name).write_text("keep me")
        with pytest.raises(FileExistsError):
            Folder(spark, tmp_path).write_csv(spark.range(1), name.partition("/")[0])
        assert (tmp_path / name).read_text() == "keep me"


def test_read_base_allows_missing_optional_columns_and_defaults_to_off_peak(
    spark, tmp_path
):
    output = Folder(spark, tmp_path)
    outputs.write_base(
        output,
        table(spark, schemas.BASE, base_rows([0.5])).drop(
            "is_peak_hour", "total_volume"
        ),
    )
    base_df = outputs.read_base(output)
    assert "total_volume" not in base_df.columns
    assert base_df.first().is_peak_hour == 0


def test_materialize_writes_to_shared_checkpoint_folder(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    assert (
        f"{spark.conf.get('spark.checkpoint.dir')}/chargetide-{spark.sparkContext.applicationId}/"
        in file
    )


def test_scratch_deletes_only_its_own_tables_on_exit(spark):
    with scratch(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(3))
        materialized_df = materialize(scratch_df)
    assert not any(
        os.path.exists(file.removeprefix("file://")) for file in scratch_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_mock_session(master):
        context = Mock(master=master, getCheckpointDir=lambda: None)
        return Mock(sparkContext=context, conf={})

    assert os.path.isdir(get_checkpoint_folder(make_mock_session("local[2]")))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_mock_session("yarn"))


def test_upserts_keep_every_version_readable_after_compaction(spark, tmp_path):
    schema = "key int, value int"
    upsert_table = UpsertTable(Folder(spark, tmp_path), "t", schema, ["key"], fan_in=2)
    state = {}
    snapshots = [{}]
    assert upsert_table.read().count() == 0
    for version in range(1, 8):
        changes = {version % 3: -version, version + 10: None}
        upsert_table.upsert(table(spark, schema, changes.items()), version)
        state = state | changes
        snapshots.append(state)
    for version, expected in enumerate(snapshots):
        assert values(upsert_table.read(version), "key", "value", by="key") == sorted(
            expected.items()
        )
    assert (
        len({file.rsplit("/", 1)[0] for file in upsert_table.read().inputFiles()}) == 3
    )
    assert values(
        upsert_table.read(matching=table(spark, "key int", [(1,), (1,)])),
        "value",
        by="key",
    ) == [-7]


def test_uncommitted_version_is_ignored_and_can_be_retried(spark, tmp_path):
    schema = "key int, value int"
    upsert_table = UpsertTable(Folder(spark, tmp_path), "t", schema, ["key"], fan_in=2)
    upsert_table.upsert(table(spark, schema, [(1, 1)]), 1)
    upsert_table.upsert(table(spark, schema, [(1, 2), (2, 2)]), 2)
    (tmp_path / "t/merged/version=2/_SUCCESS").unlink()
    assert values(upsert_table.read(), "key", "value", by="key") == [(1, 1)]
    upsert_table.upsert(table(spark, schema, [(3, 3)]), 2)
    assert values(upsert_table.read(), "key", "value", by="key") == [(1, 1), (3, 3)]


def test_lookup_pushes_down_key_ranges_to_sorted_compacted_files(
    spark, tmp_path, plan_of
):
    schema = "key int, value int"
    upsert_table = UpsertTable(Folder(spark, tmp_path), "t", schema, ["key"], fan_in=2)
    for version, keys in enumerate([range(0, 600, 2), range(0, 600, 3), [9]], 1):
        upsert_table.upsert(
            table(spark, schema, [(key, version) for key in keys]).repartition(3),
            version,
        )
    files = sorted((tmp_path / "t/merged/version=2").glob("part-*"))
    stored_keys = [
        key for file in files for key in pq.ParquetFile(file).read()["key"].to_pylist()
    ]
    assert stored_keys == sorted({*range(0, 600, 2), *range(0, 600, 3)})

    def read_by_keys(keys):
        return upsert_table.read(
            matching=table(spark, "key int", [(key,) for key in keys])
        )

    assert "GreaterThanOrEqual(key,4)" in plan_of(read_by_keys([4]))
    assert values(read_by_keys([597, 4, 5, None, 9]), "key", "value", by="key") == [
        (4, 1),
        (9, 3),
        (597, 2),
    ]
    assert values(read_by_keys(range(0, 600, 4)), "key", by="key") == list(
        range(0, 600, 4)
    )
    assert read_by_keys([]).isEmpty()
