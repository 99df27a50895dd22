"""Tests for auditing a rebuilt base table and restoring earlier table versions. The bad input data is synthetic."""

import pyarrow.compute as pc
import pytest

from chargetide import cli
from chargetide.operators import revisions
from chargetide.plans import outputs, publishing
from chargetide.settings import Settings
from chargetide.sources import schemas
from chargetide.sources.inputs import Locations
from chargetide.sources.storage import Folder, MissingInputError
from tests.support import (
    assert_tables_equal,
    base_rows,
    run_duckdb_statement,
    write_part_file,
    create_input_folder,
    sample,
    table,
    values,
)
from tests.test_publishing import (
    SimulatedCrashError,
    make_base_df,
    read_stored_utilizations,
)

BASELINE_UTILIZATIONS = [0.5] * 20

# network_id -> (rebuilt rows, expected verdict, expected reason). Each network has 20 stored slots.
REBUILD_CASES = {
    1: (base_rows([0.5 + 1e-13] * 20, 1), "unchanged", None),
    2: (base_rows([0.6] * 20, 2), "revised", None),
    3: (base_rows([0.61, 0.39] * 10, 3), "held", "utilization_shift"),
    4: (base_rows(BASELINE_UTILIZATIONS[:18], 4), "revised", None),
    5: (
        base_rows(BASELINE_UTILIZATIONS[:17], 5, sessions_count=3),
        "held",
        "lost_slots",
    ),
    6: (base_rows([None, float("nan")] * 10, 6), "held", "lost_slots"),
    7: (base_rows(BASELINE_UTILIZATIONS, 7, sessions_count=1), "held", "lost_sessions"),
    8: ([], "held", "lost_slots, lost_sessions"),
    9: (base_rows([*BASELINE_UTILIZATIONS, None], 9), "revised", None),
    10: (base_rows(BASELINE_UTILIZATIONS, 10, capacity=12.0), "revised", None),
}


@pytest.fixture
def bases(spark):
    stored = [
        row
        for network_id in REBUILD_CASES
        for row in base_rows(BASELINE_UTILIZATIONS, network_id)
    ]
    rebuilt = [
        row for rows, _, _ in REBUILD_CASES.values() for row in rows
    ] + base_rows([None, 0.9], 11)
    return table(spark, schemas.BASE, stored), table(spark, schemas.BASE, rebuilt)


def test_audit_assigns_verdict_per_network_with_inclusive_thresholds(bases, tmp_path):
    verdicts = revisions.audit(*bases)
    expected = [(verdict, reason) for _, verdict, reason in REBUILD_CASES.values()]
    assert values(verdicts, "verdict", "reason", by="network_id") == [
        *expected,
        ("new", None),
    ]
    for name, base in zip(("stored_base", "rebuilt_base"), bases):
        base.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_tables_equal(verdicts, run_duckdb_statement(tmp_path, "base_audit"))
    assert not any(
        values(
            revisions.audit(
                *bases, Settings(max_lost_share=1, max_utilization_shift=1)
            ),
            "reason",
            by=1,
        )
    )


def test_columns_missing_from_stored_base_are_not_compared_and_are_zero_filled(bases):
    stored = bases[0].drop("capacity", "total_volume")
    rebuilt = bases[1]
    revised = revisions.revise(
        stored,
        rebuilt,
        revisions.filter_accepted_networks(revisions.audit(stored, rebuilt)),
    )
    assert revised.dtypes == rebuilt.dtypes
    volumes = set(values(revised, "network_id", "total_volume", by="network_id"))
    assert volumes == {
        (network_id, 100 * (network_id in (2, 4, 9, 11))) for network_id in range(1, 12)
    }


def test_network_with_missing_export_keeps_stored_rows_while_others_are_published(
    spark, small_dir, tmp_path
):
    output = Folder(spark, tmp_path / "out")
    full_base = run_duckdb_statement(small_dir, "analytical_base")
    missing_id, new_id, *other_ids = sorted(set(full_base["network_id"].to_pylist()))
    outputs.write_base(
        output, spark.createDataFrame(full_base).filter(f"network_id != {new_id}")
    )
    sessions = sample(small_dir, "charging_sessions")
    write_part_file(
        tmp_path,
        "charging_sessions",
        sessions.filter(pc.field("network_id") != missing_id),
    )
    inputs = Locations(
        small_dir, {"charging_sessions": f"{tmp_path}/charging_sessions.parquet"}
    )

    verdicts = publishing.publish_audited_base(spark, inputs, output.root)
    assert values(verdicts, "verdict", by="network_id") == [
        "held",
        "new",
        *["unchanged"] * len(other_ids),
    ]
    assert_tables_equal(outputs.read_base(output), full_base)


def test_empty_inputs_publish_nothing_and_leave_stored_base_unchanged(spark, tmp_path):
    output = Folder(spark, tmp_path / "out")
    empty_input_dir = create_input_folder(tmp_path / "in")
    assert publishing.publish_audited_base(
        spark, empty_input_dir, output.root
    ).isEmpty() and not output.exists(outputs.BASE)
    outputs.write_base(output, make_base_df(spark, 0.2))
    assert values(
        publishing.publish_audited_base(spark, empty_input_dir, output.root),
        "verdict",
        by="verdict",
    ) == ["held"]
    assert read_stored_utilizations(output) == [
        0.2
    ] * 20 and not output.earlier_versions(outputs.BASE)


def test_any_archived_version_can_be_restored_without_losing_versions(spark, tmp_path):
    output = Folder(spark, tmp_path)
    with pytest.raises(MissingInputError):
        output.restore(outputs.BASE)
    for utilization in (0.1, 0.2, 0.3):
        outputs.write_base(output, make_base_df(spark, utilization))
    (first_version, second_version), last_write_time = output.earlier_versions(
        outputs.BASE
    ), output.finished_at(outputs.BASE)
    with pytest.raises(MissingInputError, match=f"{first_version}, {second_version}"):
        output.restore(outputs.BASE, "../../base")

    assert (
        output.restore(outputs.BASE) == second_version
        and read_stored_utilizations(output) == [0.2] * 20
    )
    assert output.finished_at(outputs.BASE) > last_write_time
    output.restore(outputs.BASE)
    assert read_stored_utilizations(output) == [0.3] * 20
    assert (
        cli.main(
            [
                "restore_table",
                "--output",
                output.root,
                "--table",
                outputs.BASE,
                "--version",
                first_version,
            ]
        )
        == 0
    )
    assert (
        read_stored_utilizations(output) == [0.1] * 20
        and len(output.earlier_versions(outputs.BASE)) == 2
    )


@pytest.mark.parametrize(
    "renames_done, survivor, other", [(0, 0.2, 0.1), (1, 0.2, 0.1), (2, 0.1, 0.2)]
)
def test_restore_interrupted_at_any_rename_leaves_both_versions_intact(
    spark, tmp_path, renames_done, survivor, other
):
    class CrashingFolder(Folder):
        allowed = iter(range(renames_done))

        def _rename(self, old, new):
            if next(self.allowed, None) is None:
                raise SimulatedCrashError
            super()._rename(old, new)

    output = Folder(spark, tmp_path)
    for utilization in (0.1, 0.2):
        outputs.write_base(output, make_base_df(spark, utilization))
    with pytest.raises(SimulatedCrashError):
        CrashingFolder(spark, tmp_path).restore(outputs.BASE)
    assert read_stored_utilizations(output) == [survivor] * 20
    output.restore(outputs.BASE)
    assert read_stored_utilizations(output) == [other] * 20
