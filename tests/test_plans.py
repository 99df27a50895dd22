"""Tests that physical plans avoid unnecessary shuffles, sorts and joins and handle data skew."""

import re
from dataclasses import replace

import pytest

from chargetide.cli import get_jobs
from chargetide.operators import backtest, utilization
from chargetide.operators.skew import MAX_GROUP_ROWS_CONF, find_skewed_groups
from chargetide.plans.datasets import Datasets
from tests.support import utc_timestamp, create_input_folder, time_index

JOBS = get_jobs()


def extract_shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    ]


@pytest.mark.parametrize("job", ["zone_features", "rolling_volume"])
def test_per_zone_jobs_use_single_shuffle(spark, small_dir, plan_of, job):
    assert extract_shuffle_keys(plan_of(JOBS[job](spark, small_dir))) == [["zone_id"]]


def test_sort_merge_join_with_zones_does_not_reshuffle_readings(
    spark, small_dir, plan_of
):
    feed = Datasets(spark, small_dir).feed
    plan = plan_of(replace(feed, zones=feed.zones.hint("merge")).timed_features())
    assert "SortMergeJoin" in plan
    assert extract_shuffle_keys(plan) == [["zone_id"], ["zone_id"]]


def test_skewed_zones_are_partially_aggregated_before_separate_shuffle(
    spark, small_dir, plan_of, crowded
):
    plan = plan_of(Datasets(spark, small_dir).feed.current())
    assert extract_shuffle_keys(plan) == [
        ["zone_id"],
        ["zone_id", "network_id", "tick"],
    ]
    assert plan.rindex("Exchange") < plan.rindex("partial_max")


def test_readings_are_shuffled_by_tick_when_pooled_or_hour_exceeds_row_limit(
    spark, tmp_path, plan_of
):
    rows = [
        (1, zone_id, tick, 1.0, 1.0, utc_timestamp())
        for zone_id in range(5)
        for tick in range(1, 25)
    ]
    input_dir = create_input_folder(
        tmp_path, time_index=time_index(24, minutes=5), zone_readings=rows
    )

    def get_keys_after_zone_shuffle(group_keys, max_group_rows):
        spark.conf.set(MAX_GROUP_ROWS_CONF, max_group_rows)
        try:
            plan = plan_of(
                utilization.hourly_utilization(
                    Datasets(spark, input_dir).feed, group_keys
                )
            )
            return [
                shuffle_keys
                for shuffle_keys in extract_shuffle_keys(plan)
                if "zone_id" not in shuffle_keys
            ][-1]
        finally:
            spark.conf.unset(MAX_GROUP_ROWS_CONF)

    assert get_keys_after_zone_shuffle(["network_id"], 60) == [
        "network_id",
        "hour_start",
    ]
    assert get_keys_after_zone_shuffle(["network_id"], 59) == [
        "tick",
        "network_id",
        "hour_start",
    ]
    assert get_keys_after_zone_shuffle([], 1000) == ["tick", "hour_start"]


def test_hot_key_is_flagged_as_skewed_only_when_large_enough_to_delay_a_stage(spark):
    def make_hot_key_df(num_rows):
        return spark.range(num_rows).selectExpr("if(id % 3 = 0, 0, id % 1000) AS key")

    large_df = make_hot_key_df(600_000)
    assert large_df.where(
        find_skewed_groups(large_df, ["key"])
    ).distinct().collect() == [(0,)]
    assert find_skewed_groups(make_hot_key_df(6_000), ["key"]) is None
    assert (
        find_skewed_groups(spark.range(2_000_000).selectExpr("id % 10 AS key"), ["key"])
        is None
    )


def test_all_groups_are_treated_as_skewed_when_too_many_to_list(spark, crowded):
    df = spark.range(6001).selectExpr("id div 3 AS key")
    assert df.where(find_skewed_groups(df, ["key"])).count() == 6001


def test_jobs_prune_unused_columns_and_windows(spark, small_dir, plan_of):
    assert "RowFrame, -35" in plan_of(Datasets(spark, small_dir).base)
    plan = plan_of(JOBS["utilization_bands"](spark, small_dir))
    assert "RowFrame, -35" not in plan
    assert "disconnect_time" not in plan


@pytest.mark.parametrize(
    "job",
    ["run_summary", "scenario_sweep", "session_file_audit", "station_utilization"],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, small_dir, plan_of, job):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", plan_of(JOBS[job](spark, small_dir))
    )


def test_session_timestamps_are_parsed_once_regardless_of_filters(
    spark, small_dir, plan_of
):
    assert plan_of(Datasets(spark, small_dir).base).count("find_in_set") == 1


def test_hourly_totals_sort_readings_once_by_zone_and_once_by_tick(
    spark, small_dir, plan_of
):
    plan = plan_of(utilization.hourly_totals(Datasets(spark, small_dir).feed))
    assert plan.count("Sort [") == 2 and "SortAggregate" not in plan
    assert not re.search(r"Aggregate\(keys=\[[^]]*tick", plan)


def test_backtest_ranks_ticks_without_tick_shuffle_or_sort_aggregate(
    spark, small_dir, plan_of
):
    plan = plan_of(backtest.build_hourly_versions(Datasets(spark, small_dir).feed))
    assert "SortAggregate" not in plan and not any(
        "tick" in keys for keys in extract_shuffle_keys(plan)
    )
