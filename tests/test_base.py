"""Tests for building the analytical base table from sessions and zone readings."""

import os
import random
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, greatest, lit, spark_partition_id

from chargetide.operators import base, readings, sessions, skew, utilization
from chargetide.plans import features
from chargetide.plans.base import analytical_base, pooled_base
from chargetide.plans.refresh import IncrementalBase, refresh_base_incrementally
from chargetide.settings import Settings
from chargetide.sources import schemas
from tests.support import (
    assert_tables_equal,
    utc_timestamp,
    base_rows,
    run_duckdb_statement,
    write_part_file,
    create_input_folder,
    table,
    time_index,
    values,
    make_zone_row,
)

NAN = float("nan")


def session(hour, network_id=1, received_at=None):
    return (
        "s",
        network_id,
        "A",
        utc_timestamp(hours=hour).isoformat(),
        None,
        3.0,
        received_at or utc_timestamp(),
    )


def test_deduplication_keeps_latest_row_and_breaks_ties_by_greater_values(spark):
    deliveries = [
        (1, 1, 1, 9.0, 9.0, utc_timestamp()),
        (1, 1, 1, None, NAN, utc_timestamp(hours=1)),
        (1, 1, 2, NAN, 9.0, utc_timestamp()),
        (1, 1, 2, -1.0, None, utc_timestamp()),
        (1, 1, 2, -1.0, -5.0, utc_timestamp()),
        *[(2, 1, 2, 4.0, float("inf"), utc_timestamp())] * 2,
    ]
    current_df = readings.current_readings(table(spark, "zone_readings", deliveries))
    measures = values(current_df, "occupancy", "volume", by=["network_id", "tick"])
    assert measures == [(None, None), (-1.0, -5.0), (4.0, None)]


def test_zone_features_handle_invalid_zones_and_unknown_ticks(spark, tmp_path):
    folder = create_input_folder(
        tmp_path,
        time_index=time_index(1),
        charging_zones=[
            make_zone_row(1, area=4.0),
            make_zone_row(2, capacity=0, area=0.0),
            make_zone_row(3, capacity=None),
        ],
        zone_readings=[
            (5, zone_id, zone_id, 15.0, 1.0, utc_timestamp())
            for zone_id in (1, 2, 3, 4)
        ],
    )
    features_df = features.zone_features(spark, folder)
    assert values(
        features_df,
        "ts",
        "utilization",
        "queue_length_proxy",
        "occupancy_density",
        by="zone_id",
    ) == [
        (datetime(2025, 3, 24), 1.5, 0.5, 3.75),
        *[(None, None, 0.0, 0.0)] * 3,
    ]


def test_rolling_volume_uses_time_ordered_row_window_and_skips_nulls(spark, tmp_path):
    volumes = [None if n % 5 == 0 else float(n * n) for n in range(40)]
    volumes[1] = 1e30
    reversed_index = [
        (200 - tick, *time_parts) for tick, *time_parts in time_index(120, minutes=5)
    ]
    rows = [
        (1, 1, 199 - 3 * n, 1.0, volume, utc_timestamp())
        for n, volume in enumerate(volumes)
    ]
    rolling_df = features.rolling_volume(
        spark,
        create_input_folder(tmp_path, time_index=reversed_index, zone_readings=rows),
    )
    frames = [
        [v for v in volumes[max(0, n - 35) : n + 1] if v is not None] for n in range(40)
    ]
    assert values(rolling_df, "rolling_3h_volume", by="ts") == pytest.approx(
        [np.mean(f) if f else None for f in frames]
    )


@pytest.mark.parametrize("is_crowded", [False, True])
def test_utilization_quantile_is_exact_with_and_without_skew_handling(
    spark, crowded, is_crowded
):
    rng = random.Random(1)
    ticks = [
        [rng.choice([0.0, 0.5, rng.uniform(-1, 2)]) for _ in range(n)]
        for n in (0, 1, 2, 3, 10, 11, 21, 2000)
    ]
    rows = [
        (1, tick, value) for tick, zones in enumerate(ticks) for value in (*zones, None)
    ]
    utilization_df = table(
        spark, "network_id long, tick long, utilization double", rows
    )
    blended_df = utilization.aggregate_by_tick(utilization_df, crowded=lit(is_crowded))
    expected = [
        0.4 * np.mean(zones) + 0.6 * np.quantile(zones, 0.9) if zones else None
        for zones in ticks
    ]
    assert values(blended_df, "utilization", by="tick") == pytest.approx(expected)
    assert values(blended_df, "zones_used", by="tick") == [
        len(zones) for zones in ticks
    ]


def test_running_total_for_skewed_keys_carries_across_partitions(spark):
    df = spark.range(3000).select(greatest(col("id") % 9, lit(6)).alias("key"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        split_df = skew.with_running_total(
            df, ["key"], [desc("id")], col("id") % 7 - 3, "total", col("key") < 8
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(split_df.inputFiles()) == 8
    assert_tables_equal(
        split_df,
        skew.with_running_total(
            df, ["key"], [desc("id")], col("id") % 7 - 3, "total", crowded=None
        ),
    )


def test_base_weights_hours_equally_and_inner_joins_sessions_with_readings(
    spark, tmp_path
):
    first_week = (1, 2, 3)
    second_week = (673,)
    next_hour = (5,)
    null_hour = (9,)
    occupancy = (
        dict.fromkeys(first_week, 2.0)
        | dict.fromkeys(second_week + next_hour, 8.0)
        | dict.fromkeys(null_hour)
    )
    folder = create_input_folder(
        tmp_path,
        time_index=time_index(700, minutes=15),
        charging_zones=[make_zone_row(1)],
        zone_readings=[
            (1, 1, tick, value, None, utc_timestamp())
            for tick, value in occupancy.items()
        ]
        * 2,
        charging_sessions=[session(-168), session(-168), session(2), session(3)],
    )
    base_df = analytical_base(spark, folder)
    columns = (
        "time_step",
        "hour_of_day",
        "sessions_count",
        "is_peak_hour",
        "mean_utilization",
        "rolling_3h_volume",
    )
    assert values(base_df, *columns, by="time_step") == [
        (0, 0, 2, 1, 0.5, 0.0),
        (1, 2, 1, 0, None, 0.0),
    ]
    assert_tables_equal(pooled_base(spark, folder), base_df.drop("network_id"))


def test_peak_hours_include_ties_at_threshold(spark):
    counts = {1: [1, 5, 5, 5], 2: [1, 2, 3, 4], 3: [7]}
    totals = [
        (network, hour, 0, n, 1.0)
        for network, hours in counts.items()
        for hour, n in enumerate(hours)
    ]
    schema = "network_id long, hour_of_day int, day_of_week int, sessions_count long, total_kwh double"
    peaks_df = sessions.compute_peak_hours(table(spark, schema, totals))
    assert values(peaks_df, "is_peak_hour", by=["network_id", "hour_of_day"]) == [
        0,
        1,
        1,
        1,
        0,
        0,
        0,
        1,
        1,
    ]


def test_local_profile_follows_daylight_saving_and_falls_back_to_utc(spark):
    time_zones = [
        "Europe/Berlin",
        "Asia/Kathmandu",
        "europe/berlin",
        "+05:00",
        "PST",
        None,
    ]
    networks_df = table(
        spark,
        "networks",
        [(network_id, None, tz) for network_id, tz in enumerate(time_zones)],
    )
    summer = datetime(2024, 10, 26, 22, 20, tzinfo=UTC)
    winter = datetime(2024, 10, 27, 22, 20, tzinfo=UTC)
    rows = [(network_id, "s", "A", summer, None, 1.0) for network_id in range(7)] + [
        (0, "s", "A", winter, None, 1.0)
    ]
    profile_df = sessions.build_local_session_profile(
        table(spark, schemas.SESSIONS, rows), networks_df
    )
    assert values(
        profile_df,
        "hour_of_day",
        "day_of_week",
        "time_zone",
        by=["network_id", "hour_of_day"],
    ) == [
        (0, 6, "Europe/Berlin"),
        (23, 6, "Europe/Berlin"),
        (4, 6, "Asia/Kathmandu"),
        *[(22, 5, "UTC")] * 5,
    ]


def test_daily_demand_includes_idle_days(spark):
    day_station_pairs = [(0, "A"), (7, "unknown"), (7, "a"), (8, "A")]
    rows = [
        (1, "s", station, utc_timestamp(days=day), None, 7.0)
        for day, station in day_station_pairs
    ]
    daily_df = sessions.compute_daily_demand(table(spark, schemas.SESSIONS, rows))
    assert values(daily_df, "active_stations", by="usage_date") == [
        1,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
        1,
    ]
    trends = values(daily_df, "kwh_7d_mean", "week_change_pct", by="usage_date")
    assert trends[-3:] == [(1.0, None), (2.0, 100.0), (3.0, None)]


def test_daily_demand_partitions_long_date_range_without_boundary_errors(spark):
    session_days = [*range(0, 2100, 7), 100_000]
    rows = [(1, "s", "A", utc_timestamp(days=day), None, 7.0) for day in session_days]
    daily_df = sessions.compute_daily_demand(
        table(spark, schemas.SESSIONS, rows)
    ).withColumn("task", spark_partition_id())
    actual = values(daily_df, "kwh_7d_mean", "week_change_pct", "task", by="usage_date")
    assert len(actual) == 100_001 and len({task for *_, task in actual}) == 8
    assert [day[:2] for day in actual[7:2100]] == [
        (1.0, None if day % 7 else 0.0) for day in range(7, 2100)
    ]


def test_forward_fills_nulls_within_each_network(spark):
    rows = base_rows([None, 0.2, None, None, 0.4]) + base_rows([None], network_id=2)
    filled_df = base.forward_fill(table(spark, schemas.BASE, rows[::-1]))
    assert values(
        filled_df, "mean_utilization", "was_filled", by=["network_id", "time_step"]
    ) == [
        (None, False),
        (0.2, False),
        (0.2, True),
        (0.2, True),
        (0.4, False),
        (None, False),
    ]


def test_session_and_zone_views_cover_base_and_share_only_network_and_calendar_columns(
    spark,
):
    base_df = table(spark, schemas.BASE, base_rows([0.5]))
    session_columns = set(base.session_view(base_df).columns)
    zone_columns = set(base.zone_view(base_df).columns)
    assert session_columns & zone_columns == {"network_id", *base.CALENDAR_COLUMNS}
    assert session_columns | zone_columns == set(base_df.columns)


def test_incremental_refresh_recomputes_only_affected_days(
    spark, tmp_path, monkeypatch
):
    ticks_by_zone = {
        (1, 1): range(1, 505),
        (1, 2): range(1, 30),
        (2, 3): [*range(1, 200, 4), 400, 401],
        (3, 4): range(1, 337),
    }
    rows = [
        (*key, tick, 1.0, float(tick), utc_timestamp(hours=tick - 1))
        for key, ticks in ticks_by_zone.items()
        for tick in ticks
    ]
    rows.append((3, 4, 100, 1.0, 5000.0, utc_timestamp(weeks=2)))
    session_rows = [
        session(hour, network) for hour in range(168) for network in (1, 2, 3)
    ]
    folder = create_input_folder(
        tmp_path,
        time_index=time_index(504),
        zone_readings=rows,
        charging_sessions=session_rows,
    )
    days_read = []
    original_hourly_totals = utilization.hourly_totals

    def spy_hourly_totals(feed):
        days_df = feed.deliveries.groupBy("zone_id").agg(
            expr("sort_array(collect_set((tick - 1) div 24))")
        )
        days_read.append(dict(days_df.collect()))
        return original_hourly_totals(feed)

    monkeypatch.setattr(utilization, "hourly_totals", spy_hourly_totals)
    assert_tables_equal(
        refresh_base_incrementally(spark, folder),
        run_duckdb_statement(folder, "refresh_base_incrementally"),
    )
    # Zone 4's late-arriving row on day 4 also affects the next two days; each recomputed day needs a 35-reading lookback.
    assert days_read[-1] == {
        1: list(range(12, 21)),
        3: [*range(2, 9), 16],
        4: list(range(2, 7)),
    }


def test_incremental_refresh_applies_corrections_and_resumes_idempotently(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)

    def make_readings(ticks, week, network_id=1):
        return [
            (
                network_id,
                1,
                tick,
                float(rng.randrange(10)),
                rng.random(),
                utc_timestamp(weeks=week),
            )
            for tick in ticks
        ]

    folder = create_input_folder(
        tmp_path / "in",
        time_index=time_index(200),
        charging_zones=[make_zone_row(1)],
        charging_sessions=[
            session(hour, 1 + hour % 2, utc_timestamp(weeks=hour % 3 - 1))
            for hour in range(168)
        ],
        zone_readings=make_readings(range(1, 120), 0)
        + make_readings(range(1, 50), 0, 2)
        + make_readings([80, 130, 131], 1),
    )
    output = str(tmp_path / "out")
    applied_versions = []
    original_apply = IncrementalBase.apply

    def fail_once_before_commit(self, is_new, version):
        original_apply(self, is_new, version)
        applied_versions.append(version)
        if applied_versions == [1, 2]:
            raise InterruptedError

    monkeypatch.setattr(IncrementalBase, "apply", fail_once_before_commit)
    with pytest.raises(InterruptedError):
        refresh_base_incrementally(spark, folder, output)
    weekly_df = refresh_base_incrementally(spark, folder, output)
    assert set(values(weekly_df, "delivery_week", by="delivery_week")) == {
        date(2025, 3, 24),
        date(2025, 3, 31),
    }
    assert_tables_equal(
        refresh_base_incrementally(spark, folder, output),
        run_duckdb_statement(folder, "refresh_base_incrementally"),
    )
    assert applied_versions == [1, 2, 2]

    write_part_file(folder, "zone_readings", make_readings([3], 1, 2))
    assert_tables_equal(
        refresh_base_incrementally(spark, folder, output),
        run_duckdb_statement(folder, "refresh_base_incrementally"),
    )
    assert applied_versions == [1, 2, 2, 2]


def test_incremental_refresh_skips_processed_files_and_rebuilds_when_settings_or_zones_change(
    spark, tmp_path
):
    tables = {
        "charging_sessions": [session(0)],
        "zone_readings": [(1, 1, 1, 5.0, 1.0, utc_timestamp())],
    }
    folder = create_input_folder(tmp_path / "in", time_index=time_index(1), **tables)
    output = str(tmp_path / "out")

    def run_refresh(**overrides):
        (row,) = refresh_base_incrementally(
            spark, folder, output, Settings(**overrides)
        ).collect()
        return row.base_revenue, row.mean_utilization

    assert run_refresh() == (45, None)
    assert run_refresh(baseline_tariff=20) == (60, None)
    write_part_file(folder, "charging_zones", [make_zone_row(1)])
    assert run_refresh(baseline_tariff=20) == (60, 0.5)

    # Corrupt the file but preserve its size and modification time, so the test fails if it is read again.
    (part_file,) = (tmp_path / "in/zone_readings.parquet").iterdir()
    original_stat = part_file.stat()
    part_file.write_bytes(bytes(original_stat.st_size))
    os.utime(part_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert run_refresh(baseline_tariff=20) == (60, 0.5)
