"""Tests that each job with an exactly specified result matches its independent reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chargetide.cli import get_jobs
from chargetide.operators.skew import MAX_GROUP_ROWS_CONF
from chargetide.plans.datasets import Datasets
from chargetide.sources import schemas
from chargetide.statements import statement_names
from tests.support import (
    assert_tables_equal,
    run_duckdb_statement,
    write_part_file,
    create_input_folder,
    get_required_arguments,
    sample,
)

JOBS = get_jobs()

STREAM_STATEMENTS = {
    "stream_session_files": "current_sessions",
    "stream_session_profile": "session_profile",
    "stream_hourly_utilization": "hourly_utilization",
    "stream_rolling_volume": "latest_rolling_volume",
    "stream_congestion_alerts": "congestion_alerts",
    "stream_live_tariffs": "published_tariffs",
    "stream_adaptive_tariffs": "streamed_outcomes",
    "stream_forecast_monitor": "daily_outlook_errors",
}
STATEMENTS = {
    name: name for name in statement_names() if name in JOBS
} | STREAM_STATEMENTS
INPUT_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if get_required_arguments(job) == ["spark", "input_dir"]
]


@pytest.fixture(scope="class")
def results(request, spark, medium_dir):
    """Yield a future per selected job. Jobs run concurrently because one job on a small sample leaves most cores idle."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(lambda name: JOBS[name](spark, medium_dir).toArrow(), job)
        for job in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", ["analytical_base"])
def test_skew_from_heavily_duplicated_reading_does_not_change_result(
    spark, small_dir, tmp_path, job
):
    tables = {name: sample(small_dir, name) for name in schemas.INPUTS}
    folder = create_input_folder(tmp_path, **tables)
    readings = tables["zone_readings"]
    write_part_file(folder, "zone_readings", readings.take([0] * (len(readings) // 2)))
    spark.conf.set(MAX_GROUP_ROWS_CONF, len(readings) // 2)
    try:
        assert Datasets(spark, folder).feed.crowded_zones is not None
        assert_tables_equal(
            JOBS[job](spark, folder), run_duckdb_statement(small_dir, job)
        )
    finally:
        spark.conf.unset(MAX_GROUP_ROWS_CONF)


@pytest.mark.parametrize(
    "job",
    [
        "blended_utilization",
        "pooled_base",
        "refresh_base_incrementally",
        "scenario_sweep",
        "station_utilization",
        "stream_hourly_utilization",
        "tariff_backtest",
    ],
)
def test_skew_handling_plan_matches_reference_sql(spark, small_dir, crowded, job):
    assert_tables_equal(
        JOBS[job](spark, small_dir), run_duckdb_statement(small_dir, STATEMENTS[job])
    )
