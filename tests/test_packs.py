"""Tests that aggregating large feeds as packed readings gives the same results as the row-based plans."""

import random

import numpy as np
import pyarrow as pa
import pytest

from chargetide.cli import get_jobs
from chargetide.functions import packs
from chargetide.operators import readings, tuning, utilization
from chargetide.operators.skew import MAX_GROUP_ROWS_CONF
from chargetide.plans.datasets import Datasets
from chargetide.session import BATCH_BYTES_SETTING
from chargetide.settings import Settings
from tests.support import (
    assert_tables_equal,
    utc_timestamp,
    run_duckdb_statement,
    create_input_folder,
    time_index,
    make_zone_row,
)


@pytest.fixture
def pack_all(spark, monkeypatch):
    """Yield a function that enables packing for feeds of any size, with small batches and a per-task row limit."""

    def enable_packing(group_limit=1_000_000):
        spark.conf.set(readings.MIN_PACKED_ROWS_CONF, 0)
        spark.conf.set(MAX_GROUP_ROWS_CONF, group_limit)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)

    monkeypatch.setattr(packs, "_READINGS_AT_ONCE", 150)
    monkeypatch.setattr(packs, "_PACKED_AT_ONCE", 300)
    yield enable_packing
    for conf_key in (
        readings.MIN_PACKED_ROWS_CONF,
        MAX_GROUP_ROWS_CONF,
        "spark.sql.execution.arrow.maxRecordsPerBatch",
    ):
        spark.conf.unset(conf_key)


@pytest.fixture(scope="module")
def dirty_dir(tmp_path_factory):
    """Create inputs with duplicates, ties, nulls, an outlier, unknown ticks, and unlisted, shared or duplicate zones."""
    rng = random.Random(5)

    def sample_measurement():
        return rng.choice(
            [
                None,
                float("nan"),
                float("inf"),
                -1.0,
                0.0,
                *(rng.uniform(0, 30) for _ in range(9)),
            ]
        )

    series_keys = [
        *((1, zone_id) for zone_id in range(1, 9)),
        (2, 1),
        (2, 9),
        (3, 2),
        (4, None),
        (None, 5),
    ]
    rows = [
        (
            *key,
            rng.randrange(95, 205),
            sample_measurement(),
            sample_measurement(),
            rng.choice([utc_timestamp(), utc_timestamp(hours=1), None]),
        )
        for key in series_keys
        for _ in range(700 if key == (1, 4) else 120)
    ]
    rows += [
        (2, 9, 190, 1.0, 1e30, utc_timestamp(hours=2)),
        (5, 10, 999, 1.0, 1.0, utc_timestamp()),
    ]
    rng.shuffle(rows)
    zones = [
        make_zone_row(1, area=4.0, fast_count=2),
        make_zone_row(2, capacity=0, area=0.0, cbd=1),
        make_zone_row(3, capacity=None, cbd=0, dynamic_pricing=1),
        *(
            make_zone_row(zone_id, capacity=zone_id, area=0.5, cbd=0, dynamic_pricing=0)
            for zone_id in (4, 5, 6, 6, 9)
        ),
    ]
    reversed_time_index = [
        (200 - tick, *time_fields) for tick, *time_fields in time_index(100, minutes=10)
    ]
    folder = tmp_path_factory.mktemp("dirty")
    return create_input_folder(
        folder, time_index=reversed_time_index, charging_zones=zones, zone_readings=rows
    )


@pytest.mark.parametrize("group_limit", [1_000_000, 500])
def test_packed_hourly_totals_match_row_based_without_window_over_readings(
    spark, dirty_dir, pack_all, plan_of, group_limit
):
    expected = utilization.hourly_totals(Datasets(spark, dirty_dir).feed).toArrow()
    pack_all(group_limit)
    packed_df = utilization.hourly_totals(Datasets(spark, dirty_dir).feed)
    plan = plan_of(packed_df)
    assert "RowFrame, -35" not in plan and "lead(" not in plan
    assert_tables_equal(packed_df, expected)


def test_packing_many_zones_produces_one_compact_pack_per_bucket():
    zone_ids = np.arange(10_000)
    single_tick_columns = {
        "bucket": zone_ids % 4,
        "network_id": zone_ids % 100,
        "zone_id": zone_ids,
        "moment": zone_ids * 0,
    }
    (packed_batch,) = packs.packed(
        [pa.record_batch(single_tick_columns)], np.dtype([("moment", "i8")])
    )
    assert packed_batch["readings"].to_pylist() == [2_500] * 4
    assert packed_batch.nbytes < 4 * len(zone_ids)


@pytest.mark.parametrize("keys", [("network_id",), ()])
def test_skewed_and_unskewed_networks_are_packed_in_one_scan(
    spark, dirty_dir, pack_all, monkeypatch, written_plans, keys
):
    expected = utilization.hourly_totals(
        Datasets(spark, dirty_dir).feed, keys
    ).toArrow()
    pack_all(group_limit=200)
    monkeypatch.setattr(readings, "_DELIVERIES_PER_BUCKET", 50)
    monkeypatch.setattr(readings.ZoneFeed, "crowded_zones", None)
    assert_tables_equal(
        utilization.hourly_totals(Datasets(spark, dirty_dir).feed, keys), expected
    )
    (plan,) = written_plans.values()
    assert (
        sum("FileScan" in line and "network_id" in line for line in plan.splitlines())
        == 1
    )


@pytest.fixture(scope="module")
def two_weeks_dir(tmp_path_factory):
    """Create inputs for two networks with sessions, outlooks and readings that are partly corrected a week later."""
    rng = random.Random(2)
    slots = [(network, hour) for network in (1, 2) for hour in range(30)]
    rows = [
        (
            network,
            zone_id,
            tick,
            float(rng.randrange(12)),
            rng.random(),
            utc_timestamp(weeks=week),
        )
        for network, zone_id in [(1, 1), (1, 2), (2, 3)]
        for week, ticks in enumerate([range(1, 50), range(45, 61)])
        for tick in ticks
    ]
    outlooks = [
        {
            "outlook_id": outlook_id,
            "network_id": network,
            "hour_of_day": hour % 24,
            "day_of_week": hour // 24,
        }
        | {"expected_utilization": rng.random(), "issued_at": utc_timestamp()}
        for outlook_id, (network, hour) in enumerate(slots)
    ]
    return create_input_folder(
        tmp_path_factory.mktemp("two_weeks"),
        time_index=time_index(60, minutes=30),
        charging_zones=[make_zone_row(zone_id) for zone_id in (1, 2, 3)],
        zone_readings=rows,
        charging_sessions=[
            (
                "s",
                network,
                "A",
                utc_timestamp(hours=hour).isoformat(),
                None,
                9.0,
                utc_timestamp(),
            )
            for network, hour in slots
        ],
        utilization_outlooks=outlooks,
    )


@pytest.fixture
def from_packs(spark, two_weeks_dir, pack_all, monkeypatch):
    """Return a function that runs a job and asserts that it aggregated packed readings and returned rows."""
    fold_calls = []
    original_fold_packs = readings.ZoneFeed.fold_packs

    def spy_fold_packs(feed, fold, *args, **kwargs):
        fold_calls.append(fold)
        return original_fold_packs(feed, fold, *args, **kwargs)

    def run_job(job_name, **kwargs):
        pack_all()
        result = get_jobs()[job_name](spark, two_weeks_dir, **kwargs).toArrow()
        assert fold_calls and len(result)
        return result

    monkeypatch.setattr(readings.ZoneFeed, "fold_packs", spy_fold_packs)
    return run_job


def test_incremental_refresh_uses_packs_and_looks_up_only_earlier_readings(
    from_packs, two_weeks_dir, written_plans
):
    assert_tables_equal(
        from_packs("refresh_base_incrementally"),
        run_duckdb_statement(two_weeks_dir, "refresh_base_incrementally"),
    )
    hourly_totals_plans = [
        plan for path, plan in written_plans.items() if "hourly_totals" in path
    ]
    assert len(hourly_totals_plans) == 2 and not any(
        "LeftSemi" in plan for plan in hourly_totals_plans
    )


def test_full_run_uses_packs(from_packs):
    result = from_packs("full_run", settings=Settings(trees=1, tree_depth=1)).sort_by(
        "network_id"
    )
    actual = result.select(["base_rows", "status", "steps_run"]).to_pylist()
    assert actual == [{"base_rows": 30, "status": "priced", "steps_run": 12}] * 2


def test_advised_forecast_uses_packs(from_packs):
    outcomes = from_packs(
        "advised_forecast_and_price", settings=Settings(trees=1, tree_depth=1)
    )
    assert sorted(outcomes["step"].to_pylist()) == sorted([*range(12)] * 2)


def test_pooled_packs_give_exact_quantile_across_networks(
    spark, dirty_dir, pack_all, plan_of
):
    expected = utilization.hourly_totals(Datasets(spark, dirty_dir).feed, ()).toArrow()
    pack_all(group_limit=5)
    packed_df = utilization.hourly_totals(Datasets(spark, dirty_dir).feed, ())
    assert "collect_list(utilizations" in plan_of(packed_df)
    assert_tables_equal(packed_df, expected)


def test_batch_byte_limit_is_disabled_while_packing_and_then_restored(
    spark, from_packs, monkeypatch
):
    original_limit = spark.conf.get(BATCH_BYTES_SETTING)
    observed_limits = []
    original_materialize = utilization.materialize

    def spy_materialize(df):
        observed_limits.append(spark.conf.get(BATCH_BYTES_SETTING))
        return original_materialize(df)

    monkeypatch.setattr(utilization, "materialize", spy_materialize)
    assert len(from_packs("pooled_base")) == 30
    assert (
        observed_limits == [str(2**31 - 1)]
        and spark.conf.get(BATCH_BYTES_SETTING) == original_limit
    )


def test_scorecard_uses_packs(from_packs, two_weeks_dir):
    assert_tables_equal(
        from_packs("kpi_scorecard"),
        run_duckdb_statement(two_weeks_dir, "kpi_scorecard"),
    )


def test_hourly_stream_uses_packs_for_large_micro_batches(from_packs, two_weeks_dir):
    assert_tables_equal(
        from_packs("stream_hourly_utilization"),
        run_duckdb_statement(two_weeks_dir, "hourly_utilization"),
    )


def test_streaming_tuning_uses_packs(from_packs, two_weeks_dir):
    assert_tables_equal(
        from_packs("stream_adaptive_tariffs"),
        run_duckdb_statement(two_weeks_dir, "streamed_outcomes"),
    )


def test_packed_zone_hours_match_row_based(spark, dirty_dir, pack_all, plan_of):
    expected = Datasets(spark, dirty_dir).zone_hours.toArrow()
    pack_all()
    packed_df = Datasets(spark, dirty_dir).zone_hours
    assert "lead(" not in plan_of(packed_df)
    assert_tables_equal(packed_df, expected)


def test_eda_report_uses_packs(from_packs, two_weeks_dir):
    assert_tables_equal(
        from_packs("eda_report"), run_duckdb_statement(two_weeks_dir, "eda_report")
    )


@pytest.fixture
def only_in_lockstep(spark, monkeypatch):
    """Force lockstep tuning by setting its step threshold to zero and removing the sequential scan."""
    monkeypatch.delattr(tuning, "scan")
    spark.conf.set(tuning.MIN_LOCKSTEP_STEPS_CONF, 0)
    yield
    spark.conf.unset(tuning.MIN_LOCKSTEP_STEPS_CONF)


def test_scorecard_uses_lockstep_tuning_above_step_threshold(
    spark, two_weeks_dir, only_in_lockstep
):
    assert_tables_equal(
        get_jobs()["kpi_scorecard"](spark, two_weeks_dir),
        run_duckdb_statement(two_weeks_dir, "kpi_scorecard"),
    )


def test_large_micro_batches_use_lockstep_tuning(
    spark, two_weeks_dir, only_in_lockstep
):
    outcomes_df = get_jobs()["stream_adaptive_tariffs"](
        spark, two_weeks_dir, steps_per_batch=28
    )
    assert_tables_equal(
        outcomes_df, run_duckdb_statement(two_weeks_dir, "streamed_outcomes")
    )
