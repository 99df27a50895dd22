"""Tests for profiling statistics and insights on small base tables with edge-case values."""

import numpy as np
import pytest
from pyspark.sql.functions import percentile

from chargetide.frames import filter_segment
from chargetide.operators import profiling, statistics
from chargetide.plans import outputs
from chargetide.plans.profile import profile_stored_base
from chargetide.sources import schemas
from chargetide.sources.storage import Folder
from tests.support import assert_tables_equal, base_rows, table, values


def make_base_df(spark, utilizations, **overrides):
    return table(spark, schemas.BASE, base_rows(utilizations, **overrides))


def test_bands_are_right_inclusive_and_unbinned_rows_count_toward_total(spark):
    bands = profiling.utilization_bands(
        make_base_df(spark, [0.0, 0.3, 0.8, 0.8, 1.1, None, -0.1, 0.31])
    )
    expected = [("discount", 1, 12.5), ("neutral", 3, 37.5), ("surge", 0, 0.0)]
    assert values(bands, "band", "slots", "share_pct", by="band") == expected


def test_describe_interpolates_quartiles_and_includes_all_null_columns(spark):
    stats = statistics.describe(
        make_base_df(spark, [None] * 4, sessions_count=[1, 2, 3, 4])
    )
    stats_by_column = {row.column_name: tuple(row)[2:] for row in stats.collect()}
    assert len(stats_by_column) == 18
    assert stats_by_column["sessions_count"] == (
        4,
        2.5,
        1.290994449,
        1.0,
        1.75,
        2.5,
        3.25,
        4.0,
    )
    assert stats_by_column["mean_utilization"] == (0, *[None] * 7)


def test_histograms_match_numpy_including_constant_metric(spark):
    utilizations = [0.0, 0.015, 0.51, 0.52, 0.999, 1.0]
    histograms = statistics.compute_histograms(
        make_base_df(spark, [*utilizations, None])
    )
    for metric, metric_values in (
        ("utilization", utilizations),
        ("kwh_per_session", [9.0] * 7),
    ):
        counts, edges = np.histogram(metric_values, bins=30)
        assert (
            values(filter_segment(histograms, metric=metric), "slots", by="bin_no")
            == counts.tolist()
        )
        assert values(
            filter_segment(histograms, metric=metric), "bin_low", by="bin_no"
        ) == pytest.approx(edges[:-1])


def test_correlations_use_complete_pairs_and_are_null_for_constants(spark):
    base = make_base_df(
        spark,
        [0.1, 0.5, 0.2, None],
        sessions_count=[1, 4, 3, 50],
        is_peak_hour=[0, 0, 0, 1],
    )
    correlations = {
        (row.column_a, row.column_b): row
        for row in statistics.compute_correlations(base).collect()
    }
    assert len(correlations) == 81
    pair = correlations["mean_utilization", "sessions_count"]
    assert (pair.pair_count, pair.correlation) == (
        3,
        pytest.approx(np.corrcoef([0.1, 0.5, 0.2], [1, 4, 3])[0, 1]),
    )
    assert correlations["is_peak_hour", "mean_utilization"].correlation is None
    assert correlations["is_peak_hour", "is_peak_hour"].correlation == 1.0
    assert correlations["total_kwh", "total_kwh"].r_squared is None


def test_heatmap_leaves_missing_slots_null(spark):
    (row,) = profiling.build_demand_heatmap(make_base_df(spark, [0.5, 0.5])).collect()
    assert tuple(row) == (1, 0, 2.0, 2.0, None, None, None, None, None)


def test_insights_are_written_in_order_with_na_for_missing_values(spark, tmp_path):
    outputs.write_base(Folder(spark, tmp_path), make_base_df(spark, [0.1225]))
    profile_stored_base(spark, str(tmp_path))
    text = "".join(
        part.read_text()
        for part in sorted((tmp_path / outputs.INSIGHTS).glob("part-*"))
    )
    assert [line.removeprefix("Network 1 | ") for line in text.splitlines()] == [
        "Peak hours: n/a",
        "Peak share: 0.0% of slots, 0.0% of sessions",
        "Sessions: 2 total, 2.0 per slot, 9.00 kWh each",
        "Revenue: 270 total, 270.00 per slot, 135.00 per session",
        "Utilization: mean 12.3%, std n/a, range 12.3% to 12.3%",
        "Bands: discount 1, neutral 0, surge 0",
        "Periods: peak n/a, off-peak 12.3%, weekday 12.3%, weekend n/a",
    ]
    summary = spark.read.csv(str(tmp_path / outputs.SUMMARY), header=True)
    assert filter_segment(summary, metric="total_sessions").first().value == "2"
    assert spark.read.csv(str(tmp_path / outputs.STATISTICS), header=True).count() == 18


@pytest.mark.parametrize("keys", [("network_id",), ()])
def test_describe_avoids_expand_and_matches_percentile(spark, plan_of, keys):
    edge_cases = [
        [0.3, None, 0.1, 0.7, 0.7, 0.2, 0.9],
        [None],
        [0.4],
        [np.inf, 1.0, -np.inf],
        [np.nan, 0.5, 0.25, 0.0],
    ]
    rows = [
        row
        for network_id, utilizations in enumerate(edge_cases)
        for row in base_rows(utilizations, network_id)
    ]
    columns = ["time_step", "mean_utilization"]
    base = table(spark, schemas.BASE, rows).select(*keys, *columns)
    quartiles = percentile("value", list(statistics.QUARTILES.values()))
    stats = statistics.describe(base, keys)
    assert "Expand" not in plan_of(stats)
    assert_tables_equal(
        stats,
        statistics.summarize_values(
            statistics.unpivot_values(base, keys, columns), keys, quartiles
        ),
    )
    assert statistics.describe(base.limit(0), keys).isEmpty()
