"""Tests that readings bucketed by zone produce the same results as the raw input, without a shuffle."""

import numpy as np
import pytest

from chargetide.cli import get_jobs
from chargetide.operators import readings
from chargetide.plans import zone_store
from chargetide.sources import zone_tables
from chargetide.sources.inputs import Locations
from chargetide.sources.storage import Folder
from tests.support import (
    assert_tables_equal,
    utc_timestamp,
    run_duckdb_statement,
    create_input_folder,
    sample,
    values,
)
from tests.test_plans import extract_shuffle_keys

JOBS = get_jobs()


@pytest.fixture(scope="module")
def store(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store") / "the zones' store")
    zone_store.store_by_zone(spark, small_dir, folder)
    return folder


@pytest.mark.parametrize("job", ["rolling_volume", "zone_features"])
def test_per_zone_jobs_avoid_shuffle_even_if_zone_table_is_too_large_to_broadcast(
    spark, small_dir, store, plan_of, monkeypatch, job
):
    original_read = zone_tables.read_by_zone

    def read_with_merge_hint(folder, name, schema):
        return (
            original_read(folder, name, schema).hint("merge")
            if "capacity" in schema.names
            else original_read(folder, name, schema)
        )

    monkeypatch.setattr(zone_tables, "read_by_zone", read_with_merge_hint)
    result_df = JOBS[job](spark, store)
    plan = plan_of(result_df)
    assert extract_shuffle_keys(plan) == [] and (
        job == "rolling_volume" or "SortMergeJoin" in plan
    )
    assert_tables_equal(result_df, run_duckdb_statement(small_dir, job))


def test_analytical_base_from_store_matches_reference_and_leaves_catalog_empty(
    spark, small_dir, store
):
    paths = {
        name: f"{store}/{name}.parquet" for name in ("zone_readings", "charging_zones")
    }
    assert_tables_equal(
        JOBS["analytical_base"](spark, Locations(small_dir, paths)),
        run_duckdb_statement(small_dir, "analytical_base"),
    )
    assert not spark.catalog.listTables()


def test_merge_shuffles_only_new_readings_until_rebucketing_is_needed(
    spark, small_dir, tmp_path, plan_of, monkeypatch
):
    raw_readings = sample(small_dir, "zone_readings")
    output = Folder(spark, tmp_path / "store")
    batch_indices = np.array_split(
        np.random.default_rng(0).permutation(len(raw_readings)), 2
    )
    first_batch_dir, second_batch_dir = (
        create_input_folder(
            tmp_path / str(n), zone_readings=raw_readings.take(batch_indices[n])
        )
        for n in range(2)
    )
    plans = []
    original_write = zone_tables.write_by_zone
    monkeypatch.setattr(
        zone_tables,
        "write_by_zone",
        lambda *args: plans.append(plan_of(args[0])) or original_write(*args),
    )

    zone_store.store_by_zone(spark, first_batch_dir, output.root)
    assert_tables_equal(
        zone_store.store_by_zone(spark, second_batch_dir, output.root),
        run_duckdb_statement(small_dir, "store_by_zone"),
    )
    merge_plan = plans[-2]
    num_buckets = zone_tables.bucket_count(output, "zone_readings.parquet")
    assert (
        merge_plan.index("Union")
        < merge_plan.index("Exchange")
        <= merge_plan.rindex("Exchange")
        < merge_plan.index("FileScan")
    )
    assert len(output.names("zone_readings.parquet/part-*")) <= num_buckets

    monkeypatch.setattr(
        readings, "_DELIVERIES_PER_PARTITION", len(raw_readings) // (2 * num_buckets)
    )
    assert_tables_equal(
        zone_store.store_by_zone(spark, first_batch_dir, output.root),
        run_duckdb_statement(small_dir, "store_by_zone"),
    )
    assert zone_tables.bucket_count(output, "charging_zones.parquet") > 2 * num_buckets
    store_locations = Locations(
        small_dir, {"zone_readings": output.path("zone_readings.parquet")}
    )
    assert_tables_equal(
        JOBS["rolling_volume"](spark, store_locations),
        run_duckdb_statement(small_dir, "rolling_volume"),
    )


def test_store_does_not_overwrite_raw_readings(spark, tmp_path):
    folder = create_input_folder(
        tmp_path, zone_readings=[(1, 1, 1, 1.0, 1.0, utc_timestamp())] * 2
    )
    with pytest.raises(FileExistsError):
        zone_store.store_by_zone(spark, folder, folder)
    assert len(sample(folder, "zone_readings")) == 2
