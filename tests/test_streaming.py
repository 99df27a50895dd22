"""Tests that streaming jobs match batch results regardless of input order, micro-batching and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from chargetide.operators.readings import ZoneFeed
from chargetide.plans.tuning import adaptive_tariffs
from chargetide.settings import Settings
from chargetide.sources import schemas
from chargetide.sources.versioned import UpsertTable
from chargetide.streaming import monitoring, readings, sessions, tariffs
from chargetide.streaming.runner import Pace
from tests.support import (
    assert_tables_equal,
    utc_timestamp,
    run_duckdb_statement,
    write_part_file,
    create_input_folder,
    sample,
    time_index,
    values,
    make_zone_row,
)
from tests.test_plans import extract_shuffle_keys


@pytest.fixture
def stop_in_second_batch(monkeypatch):
    """Inject a single failure right after the second micro-batch upserts into a table."""
    original_upsert = UpsertTable.upsert
    versions_to_fail = [2]

    def upsert_then_fail(self, rows, version):
        result = original_upsert(self, rows, version)
        if version in versions_to_fail:
            raise InterruptedError(f"stopped in batch {versions_to_fail.pop()}")
        return result

    monkeypatch.setattr(UpsertTable, "upsert", upsert_then_fail)


@pytest.mark.parametrize(
    ("job", "streamed", "statement"),
    [
        (readings.current_readings, ["zone_readings"], "current_readings"),
        (readings.stream_hourly_utilization, ["zone_readings"], "hourly_utilization"),
        (readings.stream_rolling_volume, ["zone_readings"], "latest_rolling_volume"),
        (sessions.stream_session_files, ["session_files"], "current_sessions"),
        (sessions.stream_session_profile, ["charging_sessions"], "session_profile"),
        (monitoring.stream_congestion_alerts, ["zone_readings"], "congestion_alerts"),
        (
            monitoring.stream_forecast_monitor,
            ["zone_readings", "utilization_outlooks"],
            "daily_outlook_errors",
        ),
        (tariffs.stream_live_tariffs, ["utilization_outlooks"], "published_tariffs"),
    ],
)
def test_stream_matches_batch_with_out_of_order_input_and_restart(
    spark, medium_dir, tmp_path, stop_in_second_batch, job, streamed, statement
):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for name in schemas.INPUTS:
        rows = sample(medium_dir, name)
        for indices in np.array_split(
            np.random.default_rng(0).permutation(len(rows)),
            3 if name in streamed else 1,
        ):
            write_part_file(input_dir, name, rows.take(indices))

    with pytest.raises(StreamingQueryException, match="stopped in batch 2"):
        job(spark, input_dir, output_dir, pace=Pace(files_per_batch=1))
    assert_tables_equal(
        job(spark, input_dir, output_dir, pace=Pace(files_per_batch=1)),
        run_duckdb_statement(medium_dir, statement),
    )


def test_tuning_resumes_from_bounded_state_across_batch_boundaries(
    spark, medium_dir, tmp_path, stop_in_second_batch
):
    settings = Settings(convergence_window=12)
    with pytest.raises(StreamingQueryException, match="stopped in batch 2"):
        tariffs.stream_adaptive_tariffs(
            spark, medium_dir, str(tmp_path), settings, steps_per_batch=20
        )
    streamed_df = tariffs.stream_adaptive_tariffs(
        spark, medium_dir, str(tmp_path), settings, steps_per_batch=20
    )

    assert streamed_df.filter("converged").count() > 0
    assert_tables_equal(
        streamed_df,
        adaptive_tariffs(spark, medium_dir, settings=settings).select(
            streamed_df.columns
        ),
    )
    state_df = spark.read.parquet(str(tmp_path / "adaptive_tariffs/state/changes"))
    assert state_df.selectExpr("max(size(recent))").first()[0] == 23
    assert (
        state_df.filter("version = 9").count() < state_df.filter("version = 1").count()
    )


def test_single_zone_batch_processes_only_affected_rows(spark, tmp_path, monkeypatch):
    rows = [
        (1, zone_id, tick, 9.0, 1.0, utc_timestamp(hours=tick))
        for zone_id in range(30)
        for tick in range(1, 101)
    ]
    zones = [make_zone_row(zone_id) for zone_id in range(30)]
    input_dir = create_input_folder(
        tmp_path / "in",
        time_index=time_index(100),
        charging_zones=zones,
        zone_readings=rows,
    )
    monkeypatch.delattr(ZoneFeed, "_census")
    for job in (readings.stream_rolling_volume, monitoring.stream_congestion_alerts):
        job(spark, input_dir, str(tmp_path))
    write_part_file(
        input_dir,
        "zone_readings",
        [(1, 7, tick, 1.0, 37.0, utc_timestamp(hours=tick + 1)) for tick in (10, 90)],
    )

    def count_rows(name):
        return spark.read.parquet(str(tmp_path / name)).count()

    latest_df = readings.stream_rolling_volume(spark, input_dir, str(tmp_path))
    assert (
        values(latest_df, "rolling_3h_volume", by="zone_id")
        == [1.0] * 7 + [2.0] + [1.0] * 22
    )
    assert count_rows("rolling_volume/table/changes/version=2") == 1
    assert (
        monitoring.stream_congestion_alerts(spark, input_dir, str(tmp_path)).count()
        == 30 * 98 - 6
    )
    assert (
        count_rows("congestion_alerts/last_batch"),
        count_rows("congestion_alerts/table/changes/version=2"),
    ) == (10, 6)


def test_tuning_stream_fails_on_missing_step(spark, tmp_path):
    steps_df = spark.range(0, 4, 2).selectExpr(
        "7L AS network_id", "id AS step", "0.4d AS u_pred", "0.4d AS u_actual"
    )
    steps_df.write.parquet(str(tmp_path / tariffs.STEP_INBOX / "first"))
    with pytest.raises(
        StreamingQueryException, match="Network 7 sent step 2 where step 1 was due"
    ):
        tariffs.tune_arriving_steps(spark, str(tmp_path), str(tmp_path))


def test_alerts_are_emitted_once_and_retracted_only_within_allowed_lateness(
    spark, tmp_path
):
    def make_reading(tick, occupancy, **delay):
        return (1, 1, tick, occupancy, None, utc_timestamp(hours=tick - 1, **delay))

    input_dir = create_input_folder(
        tmp_path / "in", time_index=time_index(12), charging_zones=[make_zone_row(1)]
    )

    def ingest_and_get_alert_hours(*rows):
        write_part_file(input_dir, "zone_readings", rows)
        alerts_df = monitoring.stream_congestion_alerts(spark, input_dir, str(tmp_path))
        return [
            start.hour for start in values(alerts_df, "hour_start", by="hour_start")
        ]

    assert ingest_and_get_alert_hours(
        *(make_reading(tick, 9.0) for tick in (1, 2, 3, 4, 5, 99))
    ) == [2, 3, 4]
    assert ingest_and_get_alert_hours(
        make_reading(3, 9.0), make_reading(2, 1.0, minutes=360, microseconds=1)
    ) == [2, 3, 4]
    assert ingest_and_get_alert_hours(make_reading(2, 8.0, minutes=360)) == [4]
    changelog_df = spark.read.parquet(str(tmp_path / "congestion_alerts/table/changes"))
    assert values(changelog_df, "stands", by="version") == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert spark.read.parquet(str(tmp_path / "congestion_alerts/too_late")).count() == 1


def test_daily_error_is_updated_by_newer_forecast_and_removed_by_null_correction(
    spark, tmp_path
):
    input_dir = create_input_folder(
        tmp_path / "in", time_index=time_index(2), charging_zones=[make_zone_row(1)]
    )

    def ingest_and_get_bias(name, row):
        write_part_file(input_dir, name, [row])
        return values(
            monitoring.stream_forecast_monitor(spark, input_dir, str(tmp_path)),
            "bias",
            by="usage_date",
        )

    assert (
        ingest_and_get_bias("zone_readings", (1, 1, 1, 5.0, None, utc_timestamp()))
        == []
    )
    assert ingest_and_get_bias(
        "utilization_outlooks", (1, 1, 0, 0, 0.75, utc_timestamp())
    ) == [0.25]
    assert ingest_and_get_bias(
        "utilization_outlooks", (2, 1, 0, 0, 0.25, utc_timestamp(days=1))
    ) == [-0.25]
    assert (
        ingest_and_get_bias(
            "zone_readings", (1, 1, 1, None, None, utc_timestamp(days=3))
        )
        == []
    )


def test_polling_stream_publishes_until_stopped(spark, tmp_path):
    input_dir = create_input_folder(
        tmp_path / "in", utilization_outlooks=[(1, 1, 0, 0, 0.1, utc_timestamp())]
    )

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (tmp_path / f"live_tariffs/progress/commits/{batch_id}").exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor() as executor:
        trigger = Pace(poll_seconds=1)
        future = executor.submit(
            tariffs.stream_live_tariffs, spark, input_dir, str(tmp_path), pace=trigger
        )
        try:
            wait_for_batch(0)
            write_part_file(
                input_dir,
                "utilization_outlooks",
                [(2, 1, 0, 0, 0.9, utc_timestamp(days=1))],
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(future.result(), "regime", by="regime") == ["surge"]


def test_alerts_use_one_shuffle_each_for_readings_and_adjacent_hours(
    spark, small_dir, tmp_path, written_plans
):
    monitoring.stream_congestion_alerts(spark, small_dir, str(tmp_path))
    for name in ("readings/changes/version=1", "last_batch"):
        assert extract_shuffle_keys(
            written_plans[f"{tmp_path}/congestion_alerts/{name}"]
        ) == [["zone_id"]]


def test_forecast_monitor_hourly_aggregation_uses_one_shuffle(
    spark, small_dir, tmp_path, written_plans
):
    monitoring.stream_forecast_monitor(spark, small_dir, str(tmp_path))
    plan = written_plans[f"{tmp_path}/forecast_monitor/hours/changes/version=1"]
    assert extract_shuffle_keys(plan) == [["network_id", "hour_start"]]


def test_latest_rolling_volume_uses_one_shuffle(
    spark, small_dir, tmp_path, written_plans
):
    readings.stream_rolling_volume(spark, small_dir, str(tmp_path))
    assert extract_shuffle_keys(
        written_plans[f"{tmp_path}/rolling_volume/table/changes/version=1"]
    ) == [["zone_id"]]


def test_hourly_utilization_does_not_semi_join_batch_with_itself(
    spark, small_dir, tmp_path, written_plans
):
    readings.stream_hourly_utilization(spark, small_dir, str(tmp_path))
    plan = written_plans[f"{tmp_path}/hourly_utilization/hours/changes/version=1"]
    assert "LeftSemi" not in plan and extract_shuffle_keys(plan) == [
        ["network_id", "hour_start"]
    ]
