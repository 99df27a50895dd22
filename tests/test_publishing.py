"""Tests for table overwrites and tariff publishing under simulated write failures."""

import pytest
from pyspark.sql.functions import col, raise_error

from chargetide.plans import outputs, pricing, publishing
from chargetide.sources import schemas
from chargetide.sources.storage import Folder, MissingInputError
from tests.support import (
    assert_tables_equal,
    utc_timestamp,
    base_rows,
    run_duckdb_statement,
    write_part_file,
    create_input_folder,
    table,
    values,
)


class SimulatedCrashError(Exception):
    """Raised to simulate a process crash."""


def inject_task_failure(df):
    """Append a failing partition so the last task raises after the other tasks have written their rows."""
    return df.union(df.coalesce(1).filter(raise_error("made-up failure").isNull()))


def make_base_df(spark, utilization):
    return table(spark, schemas.BASE, base_rows([utilization] * 20))


def read_stored_utilizations(output):
    return values(outputs.read_base(output), "mean_utilization", by="time_step")


def make_outlook_row(outlook_id, day_offset, utilization, hour=0, network_id=1):
    return (
        outlook_id,
        network_id,
        0,
        hour,
        utilization,
        utc_timestamp(days=day_offset, hours=23, minutes=outlook_id),
    )


def day(number):
    return utc_timestamp(days=number).date()


OUTLOOKS = [
    make_outlook_row(1, 0, 0.9),
    make_outlook_row(2, 0, 0.5),
    # Each of these two price changes is within the tolerance, but their sum exceeds it.
    make_outlook_row(3, 1, 0.5 + 1e-11),
    make_outlook_row(4, 2, 0.5 + 2e-11),
    make_outlook_row(5, 3, 0.11),
    make_outlook_row(6, 5, 0.5),
    # Both utilizations hit the price cap, so they get the same price.
    make_outlook_row(7, 1, 0.9, hour=1),
    make_outlook_row(8, 3, 7.0, hour=1),
    make_outlook_row(9, 4, float("nan")),
    make_outlook_row(10, 2, 0.5, network_id=2),
]
NETWORKS = [{"network_id": 2, "alpha": 99.0}]


def test_failed_write_preserves_existing_table_and_leaves_no_partial_output(
    spark, tmp_path
):
    output = Folder(spark, tmp_path)
    with pytest.raises(Exception, match="made-up failure"):
        outputs.write_base(output, inject_task_failure(make_base_df(spark, 0.1)))
    assert not output.exists(outputs.BASE)

    outputs.write_base(output, make_base_df(spark, 0.2))
    part_files = sorted(tmp_path.rglob("part-*"))
    with pytest.raises(Exception, match="made-up failure"):
        outputs.write_base(output, inject_task_failure(make_base_df(spark, 0.3)))
    assert (
        read_stored_utilizations(output) == [0.2] * 20
        and sorted((tmp_path / "base").glob("part-*")) == part_files
    )


@pytest.mark.parametrize("renames_done, survivor", [(0, 0.1), (1, 0.1), (2, 0.2)])
def test_overwrite_interrupted_at_any_rename_leaves_complete_table(
    spark, tmp_path, renames_done, survivor
):
    class CrashingFolder(Folder):
        renames = 0

        def _rename(self, old, new):
            if self.renames == renames_done:
                raise SimulatedCrashError
            self.renames += 1
            super()._rename(old, new)

    output = Folder(spark, tmp_path)
    outputs.write_base(output, make_base_df(spark, 0.1))
    with pytest.raises(SimulatedCrashError):
        outputs.write_base(CrashingFolder(spark, tmp_path), make_base_df(spark, 0.2))
    assert read_stored_utilizations(output) == [survivor] * 20
    outputs.write_base(output, make_base_df(spark, 0.3))
    assert read_stored_utilizations(output) == [0.3] * 20 and not list(
        tmp_path.rglob("outgoing")
    )


def test_overwriting_table_from_its_own_rows_archives_previous_version(spark, tmp_path):
    output = Folder(spark, tmp_path)
    stored = outputs.write_base(output, make_base_df(spark, 0.25))
    outputs.write_base(
        output, stored.withColumn("mean_utilization", 2 * col("mean_utilization"))
    )
    assert read_stored_utilizations(output) == [0.5] * 20
    (archived_dir,) = (tmp_path / ".replaced" / "base").iterdir()
    assert (
        output.read_csv(f".replaced/base/{archived_dir.name}", schemas.BASE)
        .first()
        .mean_utilization
        == 0.25
    )

    # Reads must not fall back to the archived version when the current table is removed.
    (tmp_path / "base").rename(tmp_path / "elsewhere")
    with pytest.raises(MissingInputError):
        outputs.read_base(output)


def test_new_version_starts_when_price_differs_from_previous_snapshot(spark, tmp_path):
    input_dir = create_input_folder(
        tmp_path / "in", utilization_outlooks=OUTLOOKS[::-1] * 2, networks=NETWORKS
    )
    history = publishing.publish_tariff_history(spark, input_dir, str(tmp_path))
    columns = (
        "hour_of_day",
        "version",
        "valid_from",
        "valid_to",
        "outlook_id",
        "p_new",
        "previous_price",
    )
    surge_price = pytest.approx(16.2)
    assert values(history, *columns, by=["hour_of_day", "version"]) == [
        (0, 1, day(0), day(3), 2, surge_price, None),
        (0, 2, day(3), day(5), 5, 14.0, surge_price),
        (0, 3, day(5), None, 6, surge_price, 14.0),
        (1, 1, day(1), None, 7, 22.0, None),
    ]
    assert_tables_equal(
        history, run_duckdb_statement(input_dir, "publish_tariff_history")
    )
    tariff_columns = ["network_id", "hour_of_day", "regime", "p_new"]
    current = history.filter("valid_to IS NULL")
    assert_tables_equal(
        current.select(tariff_columns),
        pricing.tariff_decisions(spark, input_dir).select(tariff_columns),
    )
    assert spark.read.csv(
        str(tmp_path / outputs.REFUSED_NETWORKS), header=True
    ).collect() == [("2", "invalid alpha")]

    def get_outlook_ids_as_of(as_of_date):
        return values(
            publishing.stored_tariff_history(spark, str(tmp_path), as_of_date),
            "outlook_id",
            by="hour_of_day",
        )

    assert [
        get_outlook_ids_as_of(as_of_date) for as_of_date in map(day, (-1, 2, 3, 99))
    ] == [[], [2, 7], [5, 7], [6, 7]]


def test_publishing_resumes_after_failure_without_rewriting_snapshots(
    spark, tmp_path, monkeypatch
):
    input_dir = create_input_folder(tmp_path / "in", utilization_outlooks=OUTLOOKS)
    output_dir = str(tmp_path / "out")
    written = []
    pending_failures = {f"tariff_history/{day(number)}" for number in (2, 3)}
    original_write = Folder.write_parquet

    def fail_once(self, df, name, partition_by=()):
        should_fail = name in pending_failures
        pending_failures.discard(name)
        stored = original_write(
            self, inject_task_failure(df) if should_fail else df, name, partition_by
        )
        written.append(name.removeprefix("tariff_history/"))
        return stored

    monkeypatch.setattr(Folder, "write_parquet", fail_once)
    for expected_ids in ([2, 7], [2, 7, 10]):
        with pytest.raises(Exception, match="made-up failure"):
            publishing.publish_tariff_history(spark, input_dir, output_dir)
        current = publishing.stored_tariff_history(spark, output_dir).filter(
            "valid_to IS NULL"
        )
        assert values(current, "outlook_id", by="outlook_id") == expected_ids
    for _ in range(2):
        assert_tables_equal(
            publishing.publish_tariff_history(spark, input_dir, output_dir),
            run_duckdb_statement(input_dir, "publish_tariff_history"),
        )
    assert [name for name in written if name != "changes"] == [
        str(day(number)) for number in (0, 1, 2, 3, 5)
    ]


def test_late_arriving_outlook_takes_effect_in_next_snapshot(spark, tmp_path):
    input_dir = create_input_folder(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    assert publishing.publish_tariff_history(spark, input_dir, output_dir).isEmpty()
    write_part_file(input_dir, "utilization_outlooks", [make_outlook_row(1, 0, 0.5)])
    publishing.publish_tariff_history(spark, input_dir, output_dir)
    write_part_file(
        input_dir,
        "utilization_outlooks",
        [make_outlook_row(2, 0, 0.1), make_outlook_row(3, 4, 0.4, hour=1)],
    )
    history = publishing.publish_tariff_history(spark, input_dir, output_dir)
    assert values(history, "valid_from", "valid_to", by="outlook_id") == [
        (day(0), day(4)),
        *[(day(4), None)] * 2,
    ]
