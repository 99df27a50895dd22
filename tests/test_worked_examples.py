"""Small test cases with hand-computed results, covering ties, nulls, missing slots and threshold boundaries."""

from math import sqrt

import pytest
from pyspark.sql.functions import col, lit

from chargetide.operators import (
    advice,
    base,
    convergence,
    evaluation,
    periods,
    pricing,
    profiling,
    tuning,
    zones,
)
from chargetide.plans import outputs
from chargetide.plans.evaluation import chart_stored_outcomes, tariff_backtest
from chargetide.plans.ingest import input_quality_report
from chargetide.plans.pricing import network_tariff_card
from chargetide.settings import Settings
from chargetide.sources import schemas
from chargetide.sources.storage import Folder
from tests.support import (
    utc_timestamp,
    base_rows,
    create_input_folder,
    table,
    time_index,
    values,
    make_zone_row,
)

NAN = float("nan")


def assert_rows_equal(df, expected, order_by):
    """Compare the sorted rows with the expected rows, ignoring network_id and allowing a float tolerance."""
    actual = values(
        df, *(column for column in df.columns if column != "network_id"), by=order_by
    )
    approx_expected = [
        [pytest.approx(value) if isinstance(value, float) else value for value in row]
        for row in expected
    ]
    assert list(map(list, actual)) == approx_expected


def naive_timestamp(hour):
    return utc_timestamp(hours=hour).replace(tzinfo=None)


def zone_hours(spark, rows):
    """Build an hourly zone DataFrame from (zone_id, hours since Monday, utilization, volume) tuples."""
    schema = "network_id long, zone_id long, hour_start timestamp_ntz, utilization double, total_volume double"
    return table(
        spark,
        schema,
        [(1, zone_id, naive_timestamp(hour), *rest) for zone_id, hour, *rest in rows],
    )


def make_steps_df(spark, predictions):
    slots_df = table(spark, schemas.BASE, base_rows(predictions)).withColumn(
        "u_pred", col("mean_utilization")
    )
    return pricing.with_default_parameters(
        pricing.as_steps(slots_df).select("network_id", *pricing.STEP_COLUMNS)
    )


@pytest.fixture(scope="module")
def week(spark):
    """Return seven slots for one network across Monday, Friday, Saturday and Sunday. Hours 1 and 3 are peak hours."""
    slots = {"hour_of_day": [0, 0, 0, 1, 1, 2, 3], "day_of_week": [0, 4, 5, 0, 6, 0, 0]}
    flags = {"is_weekend": [0, 0, 1, 0, 1, 0, 0], "is_peak_hour": [0, 0, 0, 1, 1, 0, 1]}
    demand = {
        "sessions_count": [1, 2, 6, 10, 4, 3, 4],
        "total_kwh": [1.0, 2.0, 3.0, 8.0, -2.0, 1e-10, 6.0],
    }
    revenue = [15.0, 30.0, 45.0, 120.0, -30.0, 6.0, 96.0]
    rows = base_rows(
        [0.2, 0.6, None, 0.5, 0.3, 0.1, None],
        base_revenue=revenue,
        **slots,
        **flags,
        **demand,
    )
    return table(spark, schemas.BASE, rows[::-1])


def test_unit_ratios(week):
    ratios_df = base.with_unit_ratios(week).filter("time_step >= 3")
    actual_df = ratios_df.select(
        "time_step", "revenue_per_kwh", "revenue_per_session", "kwh_per_session"
    )
    assert_rows_equal(
        actual_df,
        [(3, 15, 12, 0.8), (4, 0, -7.5, -0.5), (5, 0, 2, 1e-10 / 3), (6, 16, 24, 1.5)],
        "time_step",
    )


def test_peak_hours_by_utilization_include_ties_and_skip_null_hours(week):
    # The hourly means are 0.4, 0.4 and 0.1, so the upper quartile is 0.4.
    assert_rows_equal(
        profiling.build_peak_hour_report(week),
        [(7, 0.1, 0.6, [1, 3], [0, 1], [1])],
        "network_id",
    )


def test_intraday_profile(week):
    expected = [
        (0, 3, sqrt(7), 0.4, sqrt(0.08), 30, 6),
        (1, 7, sqrt(18), 0.4, sqrt(0.02), 45, 6),
        (2, 3, None, 0.1, None, 6, 1e-10),
        (3, 4, None, None, None, 96, 6),
    ]
    assert_rows_equal(profiling.build_intraday_profile(week), expected, "hour_of_day")


def test_weekly_patterns(week):
    days = [
        ("fri", -1, 1, 2, 0.6),
        ("mon", -1, 4, 4.5, 0.8 / 3),
        ("sat", -1, 1, 6, None),
        ("sun", -1, 1, 4, 0.3),
    ]
    weekday = [
        (-1, 5, 4, 0.35),
        (0, 2, 1.5, 0.4),
        (1, 1, 10, 0.5),
        (2, 1, 3, 0.1),
        (3, 1, 4, None),
    ]
    weekend = [(-1, 2, 5, 0.3), (0, 1, 6, None), (1, 1, 4, 0.3)]
    expected = (
        days
        + [("weekday", *row) for row in weekday]
        + [("weekend", *row) for row in weekend]
    )
    assert_rows_equal(
        profiling.compute_weekly_patterns(week), expected, ["segment", "hour_of_day"]
    )


def test_peak_comparison(week):
    assert_rows_equal(
        profiling.compare_peak_to_off_peak(week),
        [(6, 3, 0.4, 0.3, 62, 24, 100, 300 / 7, 60)],
        "network_id",
    )


def test_cumulative_revenue(week):
    running_revenue = values(
        profiling.compute_cumulative_revenue(week), "running_revenue", by="time_step"
    )
    assert running_revenue == [15, 45, 90, 210, 180, 186, 282]


def test_period_volatility(spark):
    # The means of hours 0 to 4 are 0.1 to 0.5, so the quartiles fall exactly on hours 1 and 3.
    utilization_by_hour = {
        0: 0.1,
        1: 0.1,
        2: 0.3,
        3: 0.4,
        4: 0.7,
        24: None,
        25: 0.3,
        28: 0.3,
    }
    hourly_df = zone_hours(
        spark,
        [(1, hour, utilization) for hour, utilization in utilization_by_hour.items()],
    )
    expected = [
        ("off_peak", [0, 1], 3, 0.5 / 3, sqrt(0.04 / 3), 0.0),
        ("peak", [3, 4], 3, 1.4 / 3, sqrt(0.13 / 3), 0.2),
        ("shoulder", [2], 1, 0.3, None, 0.2),
    ]
    assert_rows_equal(
        periods.compute_period_volatility(hourly_df), expected, "day_period"
    )


def test_input_quality(spark, tmp_path):
    valid_start = utc_timestamp().isoformat()
    sessions = [
        (None, "junk", None),
        ("a", valid_start, 1.0),
        ("a", None, NAN),
        ("A", "junk", 0.0),
        ("", valid_start, None),
    ]
    readings = [
        (1, 1, 99.0, 0),
        (1, 1, 10.0, 1),
        (1, 1, 10.0, 1),
        (1, 2, 11.0, 0),
        (1, 3, NAN, 0),
        (2, 1, 50.0, 0),
    ]
    folder = create_input_folder(
        tmp_path,
        time_index=time_index(2),
        charging_zones=[make_zone_row(1)],
        charging_sessions=[
            (session_id, 1, "A", start, None, kwh, utc_timestamp())
            for session_id, start, kwh in sessions
        ],
        zone_readings=[
            (2, zone_id, tick, occupancy, 1.0, utc_timestamp(hours=delay))
            for zone_id, tick, occupancy, delay in readings
        ],
    )
    expected = [(5, 1, 2, 2, 1, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 6, 2, 1, 1, 1, 1)]
    assert_rows_equal(input_quality_report(spark, folder), expected, "network_id")


def test_network_tariff_card_uses_per_network_slopes_and_excludes_rejected_networks(
    spark, tmp_path
):
    slots = [(network_id, hour) for network_id in (1, 2, 3) for hour in range(3)]
    folder = create_input_folder(
        tmp_path,
        networks=[
            {"network_id": 2, "epsilon": 2.0, "alpha": 2.0, "beta": 10.0},
            {"network_id": 3, "beta": 0.5},
        ],
        time_index=time_index(3),
        charging_zones=[make_zone_row(1, capacity=100)],
        zone_readings=[
            (
                network_id,
                1,
                hour + 1,
                [58.0, 21.0, None][hour],
                10.0 * hour,
                utc_timestamp(),
            )
            for network_id, hour in slots
        ],
        charging_sessions=[
            ("s", network_id, "A", utc_timestamp(hours=hour).isoformat(), None, 18.0)
            for network_id, hour in slots
        ],
    )
    expected = [
        (0, 0, 0.58, 0, "surge", 21.0, -0.1, 270, 340.2, 26),
        (1, 0, 0.21, 10, "discount", 14.4, 0.01, 1350, 1308.96, -3.04),
        (0, 0, 0.58, 0, "surge", 18.0, -0.3, 270, 226.8, -16),
        (1, 0, 0.21, 10, "discount", 13.5, 0.2, 1350, 1458.0, 8),
    ]
    assert_rows_equal(
        network_tariff_card(spark, folder), expected, ["network_id", "hour_of_day"]
    )


def test_zone_tariff_card(spark):
    hourly_df = zone_hours(
        spark,
        [
            (1, 0, 0.4, 1.0),
            (1, 168, 0.56, 3.0),
            (1, 336, None, 50.0),
            (1, 25, 1.2, -1.0),
        ],
    )
    expected = [
        (1, 0, 0, 0.48, 4, "neutral", 16.5, -0.025, 540, 579.15, 7.25),
        (1, 1, 1, 1.2, -1, "surge", 22, -7 / 60, 135, 174.9, 100 * 39.9 / 135),
    ]
    assert_rows_equal(zones.tariff_card(hourly_df), expected, "hour_of_day")


def test_zone_tuning_prices_each_hour_from_previous_day(spark):
    yesterday = [
        (1, hour, utilization, 9.0)
        for hour, utilization in enumerate([0.06, 0.06, 0.06, -0.5, None])
    ]
    today = [
        (1, 24 + hour, 0.3, volume)
        for hour, volume in enumerate([2.0, 2.0, 2.0, 0.0, 2.0, 2.0])
    ]
    # Three discounts to 13.80 each reduce revenue by 6.16%, so the discount slope increases before the fourth step.
    beta = 4 + 0.05 * 0.1 / 1.002
    last_price = 15 - 0.36 * beta
    last_shift = (15 - last_price) / 60
    last_revenue = 9 * last_price * (1 + last_shift)
    mean_gain = (-3 * 6.16 + 100 * (last_revenue / 135 - 1)) / 4
    mean_reward = 0.33 * mean_gain + 3.3 * (3 * 0.02 + last_shift) / 4
    expected = (
        1,
        4,
        945,
        3 * 253.368 + last_revenue,
        mean_gain,
        mean_reward,
        0.25,
        4,
        beta,
        False,
    )
    assert_rows_equal(
        zones.adaptive_tariffs(zone_hours(spark, yesterday + today)),
        [expected],
        "zone_id",
    )


def test_zone_segments(spark):
    hourly_df = zone_hours(
        spark,
        [
            (1, 0, 0.8),
            (1, 24, 0.9),
            (2, 0, 0.4),
            (2, 1, None),
            (3, 0, 1.0),
            (4, 0, 0.1),
        ],
    )
    central_attrs = {"cbd": 1, "dynamic_pricing": 0, "fast_count": 2}
    zone_rows = [
        make_zone_row(1, **central_attrs),
        make_zone_row(2, **central_attrs),
        make_zone_row(3, cbd=0, dynamic_pricing=1, fast_count=0),
    ]
    zone_rows.append(make_zone_row(4, cbd=2, fast_count=-1))
    expected = [
        ("central", "flat", "fast", 0, 2, 3, 0.7, sqrt(0.07), 100 / 3),
        ("other", "dynamic", "slow", 0, 1, 1, 1, None, 100),
        ("unknown", "unknown", "unknown", 0, 1, 1, 0.1, None, 0),
    ]
    assert_rows_equal(
        zones.compare_segments(hourly_df, table(spark, "charging_zones", zone_rows)),
        expected,
        "district",
    )


def test_stability_checks_use_strict_thresholds(spark):
    schema = "step long, revenue_gain_pct double, alpha double, utilization_new double, q_actual double"
    rows = [
        (0, 0, 9, 0.8, 6),
        (1, 2, 4, 0.7, 2),
        (2, 1, 4.005, 0.5, 2),
        (3, 1, 4.005, 0.5, 0),
        (4, 1, 4, 0.1, 0),
    ]
    constant_columns = {
        "network_id": 1,
        "epsilon": 0.25,
        "beta": 4.0,
        "baseline_queue": 5.0,
    }
    outcomes_df = table(spark, schema, rows).withColumns(
        {name: lit(value) for name, value in constant_columns.items()}
    )
    expected = [
        (1, 1, 5, 0.05, 0.8, 4, False, False, False, False, 0),
        (2, 0.25, 0.005, 0.1, 0.7, 2, True, True, True, True, 1),
        (3, 0, 0, 0, 0.5, 1, True, True, True, True, 2),
        (4, 0, 0.005, 0.2, 0.5, 0, True, True, False, True, 0),
    ]
    assert_rows_equal(
        convergence.compute_stability_checks(
            outcomes_df, settings=Settings(convergence_window=2)
        ),
        expected,
        "step",
    )


def test_run_summary(spark):
    schema = """network_id long, step long, revenue_gain_pct double, reward double, epsilon double, alpha double,
        beta double, converged boolean, fallback_used boolean, update_advised boolean"""
    updates = [None, None, True, False, False]
    rows = [
        (1, n, n - 1, 2 * n, 5 - n, 4, n, n == 4, n == 0, update)
        for n, update in enumerate(updates)
    ]
    rows.append((2, 0, 7, 3, 1, 2, 3, False, True, None))
    expected = [
        (5, 1, 4, 1, 4, 4, True, 4, 1, 80, 1, 2, 100 / 3),
        (1, 7, 3, 1, 2, 3, False, 0, 1, 0, 0, 0, 0),
    ]
    assert_rows_equal(
        evaluation.run_summary(table(spark, schema, rows[::-1])), expected, "network_id"
    )


def test_audit_trail_records_decision_source(spark):
    # The replies are synthetic. The adviser cannot override the rule for utilization from 0.264 to 0.558 inclusive.
    labels = ["discount", "surge", "discount", "cheap"]
    replies = [
        (n, 1, n, "regime", 1, f'{{"regime": "{name}", "rationale": "Mine"}}')
        for n, name in enumerate(labels)
    ]
    advice_df = advice.extract_advice(table(spark, "advice_replies", replies))
    advised_steps_df = advice.with_advice(
        make_steps_df(spark, [0.558, 0.532, 0.72, 0.09, 0.4]), advice_df
    )
    audit_df = advice.with_audit_columns(tuning.tune(advised_steps_df)).select(
        "step", "p_new", *advice.AUDIT_COLUMNS[:-3], "rationale"
    )
    expected = [
        (
            0,
            19.68,
            "surge",
            "discount",
            False,
            "rule",
            True,
            0.15,
            0,
            False,
            "Surge: u=55.80% > threshold=48%",
        ),
        (1, 18.12, "surge", "surge", False, "rule", False, 0.1, 0, False, "Mine"),
        (2, 16.44, "surge", "discount", True, "adviser", False, 0, -1.0, False, "Mine"),
        (
            3,
            13.92,
            "discount",
            "invalid",
            True,
            "rule",
            False,
            0,
            0.75,
            True,
            "Discount: u=9.00% < threshold=36%",
        ),
        (
            4,
            15.5,
            "neutral",
            None,
            False,
            "rule",
            False,
            0,
            0,
            True,
            "Neutral: u=40.00% in [36%, 48%]",
        ),
    ]
    assert_rows_equal(audit_df, expected, "step")


def test_trajectory_from_stored_outcomes_handles_missing_parameter_column(
    spark, tmp_path
):
    columns = (
        "step",
        "u_pred",
        "p_new",
        "revenue_baseline",
        "revenue_new",
        "revenue_gain_pct",
    )
    steps = [
        (2, 0.36, 15, 600, 600, 0),
        (0, 0.6, 20, 100, 120, 20),
        (1, 0.1, 14, 300, 270, -10),
    ]
    rows = [
        dict(zip(columns, step), network_id=1, regime="any", epsilon=0.3, beta=5)
        for step in steps
    ]
    Folder(spark, tmp_path).write_csv(
        table(spark, schemas.OUTCOMES, rows).drop("alpha"), outputs.OUTCOMES
    )
    expected = [
        (0, "any", 20, 0.3, None, 5, 20, True, 60, 18),
        (1, "any", 14, 0.3, None, 5, -10, False, 10, 14.625),
        (2, "any", 15, 0.3, None, 5, 0, True, 36, 14.85),
    ]
    assert_rows_equal(chart_stored_outcomes(spark, str(tmp_path)), expected, "step")


def test_off_peak_uplift(spark):
    slots = base_rows(
        [0.06, 0.33, 0.36, None], sessions_count=[10, 30, 99, 99]
    ) + base_rows([0.5], network_id=2)
    final_params_df = table(
        spark,
        "network_id long, epsilon double, alpha double, beta double",
        [(1, 5, 4, 10), (2, 5, 4, 10)],
    )
    # At a price of 12.00 demand would double, but growth is capped at 40%; at 14.70 it grows by 10%.
    uplift_df = evaluation.estimate_off_peak_uplift(
        evaluation.reprice(table(spark, schemas.BASE, slots), final_params_df)
    )
    assert_rows_equal(uplift_df, [(2, 40, 7.0, 17.5), (0, 0, 0, 0)], "network_id")


@pytest.mark.parametrize(
    ("tuned", "expected"),
    [
        (
            {"epsilon": 0.5},
            (1, 15390.0, 14580.0, 0, -100 / 19, -0.33 * 6 - 0.33 * 0.5, 0),
        ),
        (
            {"epsilon": 0.5, "alpha": 8.0},
            (1, 15390.0, 15120.0, 200 / 19, -100 / 57, -0.33 * 2 - 0.33 * 1.5, 3.0),
        ),
    ],
)
def test_tuning_benefit_counts_only_price_changes(spark, tuned, expected):
    steps_df = make_steps_df(spark, [0.53])
    tuned_steps_df = steps_df.withColumns(
        {name: lit(value) for name, value in tuned.items()}
    )
    tuned_outcomes_df, fixed_outcomes_df = (
        pricing.score_steps(pricing.with_price(df, "u_pred"))
        for df in (tuned_steps_df, steps_df)
    )
    assert_rows_equal(
        evaluation.compute_tuning_benefit(tuned_outcomes_df, fixed_outcomes_df),
        [expected],
        "network_id",
    )


def test_regime_distribution_counts_boundary_values_and_nulls_as_neutral(spark):
    slots_df = table(spark, schemas.BASE, base_rows([0.36, 0.48, None, 0.359, 0.1]))
    classified_df = evaluation.classify_regimes(slots_df, "mean_utilization")
    distribution_df = evaluation.compute_regime_distribution(
        {
            "base": classified_df,
            "steps": classified_df.filter("time_step = 3"),
            "none": classified_df.limit(0),
        }
    )
    expected = [
        ("base", "discount", 2, 40),
        ("base", "neutral", 3, 60),
        ("base", "surge", 0, 0),
    ]
    expected += [
        ("steps", "discount", 1, 100),
        ("steps", "neutral", 0, 0),
        ("steps", "surge", 0, 0),
    ]
    assert_rows_equal(distribution_df, expected, ["population", "regime"])


def test_runs_truncated_by_max_steps_are_reported(spark, tmp_path):
    outputs.report_truncated_runs(
        Folder(spark, tmp_path), make_steps_df(spark, [0.5] * 5), Settings(max_steps=2)
    )
    assert spark.read.csv(
        str(tmp_path / outputs.SHORTENED_RUNS), header=True
    ).collect() == [("1", "3")]


def test_backtest_uses_only_data_received_by_each_midnight_cutoff(spark, tmp_path):
    # Each tuple is (day, occupancy out of 100 in the first hour of that day, arrival time).
    deliveries = [
        (0, 1e18, utc_timestamp(hours=1)),
        (0, 20.0, utc_timestamp(days=2)),
        (1, 60.0, utc_timestamp(days=3, hours=5)),
    ]
    deliveries += [
        (2, 40.0, utc_timestamp(days=2, hours=1)),
        (3, 0.0, utc_timestamp(days=3)),
        (4, 70.0, utc_timestamp(days=9)),
    ]
    deliveries += [
        (5, 90.0, utc_timestamp(days=5)),
        (5, None, utc_timestamp(days=900_000)),
        (6, 10.0, utc_timestamp(days=6)),
    ]
    rows = [
        (network_id, 1, 24 * day + 1, occupancy, 2.0, received_at)
        for day, occupancy, received_at in deliveries
        for network_id in (1, 1, 2)
    ]
    tables = {
        "networks": [{"network_id": 2, "alpha": NAN}],
        "charging_zones": [make_zone_row(1, capacity=100)],
    }
    folder = create_input_folder(
        tmp_path, time_index=time_index(168), zone_readings=rows, **tables
    )
    expected = [
        (naive_timestamp(0), 0, None, 0.2, None, 15, 270, 270),
        (naive_timestamp(24), 1, 1, 0.6, "surge", 22, 270, 349.8),
        (naive_timestamp(48), 1, 1, 0.4, "surge", 22, 270, 349.8),
        (naive_timestamp(72), 2, 0.3, 0, "discount", 14.76, 270, 266.74272),
        (naive_timestamp(96), 4, 0.3, 0.7, "discount", 14.76, 270, 266.74272),
        (naive_timestamp(144), 5, 0.42, 0.1, "neutral", 15.75, 270, 279.95625),
    ]
    assert_rows_equal(tariff_backtest(spark, folder, folder), expected, "hour_start")
    report_df = spark.read.csv(
        f"{folder}/reports/backtest", header=True, inferSchema=True
    )
    assert_rows_equal(
        report_df,
        [(5, sqrt(0.8724 / 5), 0.404, 1 - 0.8724 / 0.372, 100 * 163.04169 / 1620)],
        "network_id",
    )
