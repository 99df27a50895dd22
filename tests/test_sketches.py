"""Tests that approximate quantiles are within 1% rank error and all other aggregates are exact."""

import math

import numpy as np
import pytest

from chargetide.plans import features, ingest, pricing
from tests.support import run_duckdb_statement, sample


def assert_within_rank_error(estimate, values, quantile):
    sorted_values = np.sort(values)
    count = len(values)
    min_rank = math.floor((quantile - 0.01) * count)
    max_rank = math.ceil((quantile + 0.01) * count) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, count) - 1]
    )


@pytest.fixture(scope="module")
def measured(medium_dir):
    return (
        run_duckdb_statement(medium_dir, "zone_features")
        .to_pandas()
        .dropna(subset="utilization")
    )


def test_blended_utilization_aggregates_across_networks(spark, medium_dir, measured):
    values_by_tick = {
        tick: group.to_numpy() for tick, group in measured.groupby("tick").utilization
    }
    rows = features.approx_blended_utilization(spark, medium_dir).collect()
    assert sorted(row.tick for row in rows) == sorted(values_by_tick)
    for row in rows:
        assert (row.zones_used, row.zone_mean) == (
            len(values_by_tick[row.tick]),
            pytest.approx(values_by_tick[row.tick].mean()),
        )
        assert row.utilization == pytest.approx(
            0.4 * row.zone_mean + 0.6 * row.zone_p90
        )
        assert_within_rank_error(row.zone_p90, values_by_tick[row.tick], 0.9)


def test_daily_thresholds_are_cumulative(spark, medium_dir, measured):
    readings = measured.dropna(subset="ts").assign(day=lambda pdf: pdf.ts.dt.date)
    readings_by_network = dict(list(readings.groupby("network_id")))
    rows = pricing.approx_zone_thresholds(spark, medium_dir).collect()
    assert len(rows) == readings.groupby(["network_id", "day"]).ngroups
    for row in rows:
        network_readings = readings_by_network[row.network_id]
        values_to_date = network_readings.utilization[
            network_readings.day <= row.as_of_date
        ]
        assert row.readings == len(values_to_date)
        assert_within_rank_error(row.discount_threshold, values_to_date, 0.25)
        assert_within_rank_error(row.surge_threshold, values_to_date, 0.75)


def test_input_statistics_are_computed_before_cleaning(spark, medium_dir):
    table_by_column = {
        "occupancy": "zone_readings",
        "volume": "zone_readings",
        "kwh_delivered": "charging_sessions",
    }
    expected = {}
    for column, table_name in table_by_column.items():
        raw = sample(medium_dir, table_name).to_pandas()
        finite = raw[np.isfinite(raw[column])]
        expected |= {
            (network_id, column): series
            for network_id, series in finite.groupby("network_id")[column]
        }
    rows = ingest.approx_describe_inputs(spark, medium_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        series = expected[row.network_id, row.column_name]
        exact_stats = (
            row.value_count,
            row.mean_value,
            row.std_value,
            row.min_value,
            row.max_value,
        )
        assert exact_stats == pytest.approx(
            (len(series), series.mean(), series.std(), series.min(), series.max())
        )
        for estimate, quantile in ((row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)):
            assert_within_rank_error(estimate, series, quantile)
