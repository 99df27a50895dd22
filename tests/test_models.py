"""Tests that train/test splits have exact sizes and models beat their baselines without data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, expr, when

from chargetide.frames import filter_segment
from chargetide.models import boosting, clusters, demand, load_forecast, zone_forecasts
from chargetide.operators import splits
from chargetide.plans import forecasting, outputs
from chargetide.plans.datasets import Datasets
from chargetide.settings import Settings
from chargetide.sources import schemas
from chargetide.sources.storage import Folder
from tests.support import (
    assert_tables_equal,
    base_rows,
    run_duckdb_statement,
    counted_jobs,
    table,
    values,
)


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_chronological_split_has_exact_sizes_and_rejects_undersized_series(spark):
    rows = base_rows([0.5] * 168) + base_rows([None] * 23, 2) + base_rows([0.5] * 22, 3)
    base_df = table(spark, schemas.BASE, rows)
    split_stats_df = (
        splits.chronological_split(base_df)
        .groupBy("network_id", "split_name")
        .agg(F.min("time_step"), F.max("step") + 1)
    )
    assert sorted(split_stats_df.collect()) == [
        (1, "test", 100, 68),
        (1, "train", 0, 100),
        (2, "test", 13, 10),
        (2, "train", 0, 13),
    ]
    assert splits.too_small(base_df, "time_step").collect() == [
        (3, "22 rows leave fewer than 10 to test")
    ]


def test_stratified_split_preserves_proportions_and_ignores_row_order_and_other_networks(
    spark,
):
    rows = base_rows([0.9] + [0.1] * 12 + [0.3] * 10 + [0.8] * 11 + [None] * 3)
    split_df = splits.stratified_split(table(spark, schemas.BASE, rows))
    train_df = filter_segment(split_df, split_name=splits.TRAIN)
    assert split_df.count() == 34
    assert sorted(train_df.groupBy("stratum").count().collect()) == [
        ("discount", 7),
        ("neutral", 12),
        ("surge", 1),
    ]
    assert values(
        filter_segment(train_df, stratum="discount"), "time_step", by="time_step"
    ) != list(range(1, 8))

    multi_network_df = table(
        spark, schemas.BASE, base_rows([0.5] * 40, 2) + rows[::-1]
    ).repartition(5)
    assert_tables_equal(
        filter_segment(splits.stratified_split(multi_network_df), network_id=1),
        split_df,
    )


def test_demand_model_validates_inputs(spark):
    base_df = table(spark, schemas.BASE, base_rows([0.5, 0.6]))
    with pytest.raises(demand.NotTrainedError):
        demand.DemandModel().predict(base_df)
    with pytest.raises(ValueError, match="cannot also be a feature"):
        demand.DemandModel(features=["hour_of_day", "mean_utilization"])
    with pytest.raises(ValueError, match="at least one training row"):
        demand.DemandModel().fit(base_df.limit(0))


def test_demand_model_uses_available_features_and_clips_only_predictions(spark):
    utilizations = [0.2] * 84 + [0.0, 1.6] * 35 + [1.4] * 13 + [float("inf")]
    base_df = table(
        spark, schemas.BASE, base_rows(utilizations, occupancy_density=float("nan"))
    ).drop("day_of_week")
    model = demand.DemandModel(Settings(trees=3, tree_depth=2, tree_sampling=1)).fit(
        base_df
    )
    assert "day_of_week" not in model.features and model.trees.getNumTrees == 3
    predictions = dict(
        values(
            model.predict(base_df).where("congestion_prob = u_pred"),
            "time_step",
            "u_pred",
            by="u_pred",
        )
    )
    assert len(predictions) == 168
    assert [predictions[step] for step in (0, 120, 167)] == pytest.approx(
        [0.2, 0.8, 1.0], abs=0.03
    )


def test_round_schedule_covers_all_trees_and_compounds_learning_rate():
    assert boosting.build_round_schedule(
        Settings(trees=5, trees_per_round=2, tree_rate=0.5)
    ) == [(2, 1.0), (2, 0.75), (1, 0.5)]
    assert boosting.build_round_schedule(
        Settings(trees=3, trees_per_round=1, tree_rate=0.25)
    ) == [(1, 1.0), (1, 0.25), (1, 0.25)]
    assert sum(size for size, _ in boosting.build_round_schedule(Settings())) == 300


def test_each_boosting_round_fits_residuals_of_previous_rounds(spark):
    # Utilization is the sum of two step functions. The first stumps fit the larger, and later ones 7/8 of the smaller.
    utilizations = [
        0.2 + 0.4 * (hour >= 12) + 0.14 * (day >= 5)
        for hour in range(24)
        for day in range(7)
    ]
    base_df = table(spark, schemas.BASE, base_rows(utilizations))
    settings = Settings(
        trees=5, trees_per_round=2, tree_depth=1, tree_rate=0.5, tree_sampling=1
    )
    model = demand.DemandModel(settings, ["hour_of_day", "day_of_week"]).fit(base_df)
    residuals = [
        (0.1 if day >= 5 else -0.04) / 8 for _ in range(24) for day in range(7)
    ]
    assert model.trees.getNumTrees == 5
    assert values(model.predict(base_df), "u_pred", by="time_step") == pytest.approx(
        np.subtract(utilizations, residuals)
    )


def test_boosting_shuffles_once_and_is_independent_of_row_order_and_stage_size(
    spark, plan_of, monkeypatch
):
    rows = base_rows(np.random.default_rng(0).random(168).tolist())
    settings = Settings(trees=6, trees_per_round=2, tree_depth=2)
    plans = []
    original_checkpoint = boosting.checkpoint
    monkeypatch.setattr(boosting, "_ROWS_PER_PARTITION", 60)
    monkeypatch.setattr(
        boosting,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
    )

    def fit_and_predict(base_df, trees_per_stage):
        monkeypatch.setattr(boosting, "_TREES_PER_STAGE", trees_per_stage)
        return values(
            demand.DemandModel(settings).fit(base_df).predict(base_df),
            "u_pred",
            by="time_step",
        )

    three_stage_predictions = fit_and_predict(table(spark, schemas.BASE, rows), 2)
    assert ["Exchange" in plan or "Sort" in plan for plan in plans] == [
        True,
        False,
        False,
    ]
    assert fit_and_predict(
        table(spark, schemas.BASE, rows[::-1]).repartition(5), 6
    ) == pytest.approx(three_stage_predictions)


def test_large_model_batch_predictions_match_reloaded_model(
    spark, plan_of, monkeypatch
):
    rng = np.random.default_rng(1)
    rows = [
        row | {"total_volume": rng.choice([None, np.inf, *rng.random(5)])}
        for row in base_rows([0.0] * 168)
    ]
    base_df = table(
        spark,
        schemas.BASE,
        [row | {"mean_utilization": rng.uniform(-0.5, 1.5)} for row in rows],
    )
    monkeypatch.setattr(boosting, "_ROWS_PER_PARTITION", 60)
    model = demand.DemandModel(Settings(trees=4, trees_per_round=2, tree_depth=3)).fit(
        base_df
    )
    folder = Folder(spark)
    model.save(folder)
    batch_predictions_df = model.predict(base_df)
    assert plan_of(batch_predictions_df).count("ArrowEvalPython") == 1
    expected = values(
        demand.DemandModel.load(folder).predict(base_df), "u_pred", by="time_step"
    )
    assert values(batch_predictions_df, "u_pred", by="time_step") == pytest.approx(
        expected, abs=1e-14
    )


def test_each_learning_curve_tree_shrinks_residuals_by_learning_rate(
    spark, monkeypatch
):
    monkeypatch.setattr(boosting, "_TREES_PER_STAGE", 3)

    def make_step_function_df(amplitude):
        return table(
            spark,
            schemas.BASE,
            base_rows([0.5 - amplitude] * 84 + [0.5 + amplitude] * 84),
        )

    # One stump fits the training set. The test set has a smaller amplitude, so test error is lowest at two trees.
    settings = Settings(trees=5, tree_depth=1, tree_rate=0.5, tree_sampling=1)
    train_df = make_step_function_df(0.4)
    test_df = make_step_function_df(0.3).where("is_weekend = 1")
    curve_df = demand.DemandModel(settings, ["hour_of_day"]).learning_curve(
        train_df, test_df
    )
    expected = [
        (
            num_trees,
            168,
            48,
            0.4 / 2**num_trees,
            abs(0.4 / 2**num_trees - 0.1),
            num_trees == 2,
        )
        for num_trees in range(6)
    ]
    assert_tables_equal(curve_df, table(spark, demand.LEARNING_CURVE_SCHEMA, expected))


def test_each_additional_tree_runs_one_spark_job_per_depth_level(spark):
    base_df = table(
        spark, schemas.BASE, base_rows(np.random.default_rng(0).random(168).tolist())
    )

    def count_jobs(num_trees):
        with counted_jobs(spark) as jobs:
            demand.DemandModel(Settings(trees=num_trees, tree_depth=3)).learning_curve(
                base_df, base_df
            )
        return len(jobs)

    assert count_jobs(7) - count_jobs(2) == 5 * 3


def test_learning_curve_starts_at_mean_and_falls_no_faster_than_learning_rate(
    spark, medium_dir, request
):
    num_trees = 300 if request.config.getoption("--thorough", False) else 24
    curve_pdf = forecasting.demand_learning_curve(
        spark, medium_dir, settings=Settings(trees=num_trees)
    ).toPandas()
    assert (
        curve_pdf.tree_count.tolist() == list(range(num_trees + 1))
        and curve_pdf.is_best.sum() == 1
    )
    assert (
        (curve_pdf.train_rmse / curve_pdf.train_rmse.shift())
        .dropna()
        .between(0.95, 1.01)
        .all()
    )
    assert curve_pdf.test_rmse.iloc[-1] <= 0.6 * curve_pdf.test_rmse.iloc[0]


def test_demand_forecast_trains_all_trees_and_reports_held_out_error(
    spark, medium_dir, tmp_path
):
    forecast_pdf = forecasting.demand_forecast(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    train_pdf = forecast_pdf[forecast_pdf.split_name == "train"]
    test_pdf = forecast_pdf[forecast_pdf.split_name == "test"]
    error_ratio = rmse(test_pdf.u_pred - test_pdf.u_actual) / rmse(
        train_pdf.u_actual.mean() - test_pdf.u_actual
    )
    report = spark.read.csv(
        str(tmp_path / outputs.FORECAST_ERROR), header=True, inferSchema=True
    ).first()
    assert error_ratio <= 0.6
    assert (report.trees, report.bound, report.within_bound) == (300, 0.6, True)
    assert (report.rmse, report.error_ratio) == pytest.approx(
        (rmse(test_pdf.u_pred - test_pdf.u_actual), error_ratio)
    )


def test_demand_forecast_does_not_train_on_test_rows(spark, medium_dir):
    settings = Settings(trees=20)
    forecast_df = forecasting.demand_forecast(spark, medium_dir, settings=settings)
    base_df = spark.createDataFrame(run_duckdb_statement(medium_dir, "analytical_base"))
    join_keys = ["network_id", "time_step"]
    retrained_model = demand.DemandModel(settings).fit(
        base_df.join(
            filter_segment(forecast_df, split_name="train"), join_keys, "left_semi"
        )
    )
    retrained_forecast_df = retrained_model.predict(
        base_df.join(forecast_df, join_keys, "left_semi")
    )
    assert_tables_equal(
        retrained_forecast_df.select(*join_keys, "u_pred"),
        forecast_df.select(*join_keys, "u_pred"),
    )


def test_congestion_probability_beats_constant_baseline(spark, medium_dir):
    forecast_pdf = forecasting.congestion_probability(spark, medium_dir).toPandas()
    assert forecast_pdf.congestion_prob.between(0, 1).all()
    assert rmse(
        forecast_pdf.congestion_prob - forecast_pdf.congested
    ) ** 2 <= 0.75 * forecast_pdf.congested.var(ddof=0)


def test_load_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    forecast_pdf = forecasting.charging_load_forecast(spark, medium_dir).toPandas()
    assert forecast_pdf.kwh_pred.between(0, np.inf, inclusive="left").all()
    comparable_pdf = forecast_pdf.dropna(subset="kwh_naive")
    model_mae, naive_mae = (
        (comparable_pdf[name] - comparable_pdf.kwh_actual).abs().mean()
        for name in ("kwh_pred", "kwh_naive")
    )
    assert model_mae <= 0.95 * naive_mae


@pytest.mark.parametrize(
    ("model", "prediction", "unseen_hours"),
    [
        (zone_forecasts.day_ahead_forecast, "u_pred", 24),
        (zone_forecasts.congestion_probability, "congestion_prob", 1),
    ],
)
def test_zone_forecasts_do_not_leak_future_data(
    spark, small_dir, model, prediction, unseen_hours
):
    datasets = Datasets(spark, small_dir)
    zone_hours_df = datasets.zone_hours
    calendar = datasets.calendar
    cutoff = expr("timestamp_ntz '2025-04-03 09:00:00'")
    perturbed_utilization = when(
        col("hour_start") >= cutoff, 1 - col("utilization")
    ).otherwise(col("utilization"))
    is_unaffected = col("hour_start") < cutoff + expr(f"interval {unseen_hours} hours")
    original_df, perturbed_df = (
        model(history_df, calendar)
        .where(is_unaffected)
        .select("zone_id", "hour_start", prediction)
        for history_df in (
            zone_hours_df,
            zone_hours_df.withColumn("utilization", perturbed_utilization),
        )
    )
    assert original_df.where(col("hour_start") >= cutoff).count() > 0
    assert_tables_equal(original_df, perturbed_df)


def test_load_forecast_does_not_leak_target_day_and_covers_new_networks(spark):
    def run_forecast(last_day_kwh):
        rows = [(1, day, 100.0 + 30 * (day % 7)) for day in range(29)] + [
            (1, 29, last_day_kwh),
            (2, 29, last_day_kwh),
        ]
        daily_df = table(spark, "network_id long, day int, total_kwh double", rows)
        dated_df = daily_df.withColumn("usage_date", date_from_unix_date("day"))
        return values(
            load_forecast.forecast_next_day_load(dated_df),
            "kwh_pred",
            by=["usage_date", "network_id"],
        )

    predictions = run_forecast(130.0)
    assert predictions[-2] == pytest.approx(130, abs=5)
    assert predictions[-1] > 0
    assert run_forecast(-9000.0) == pytest.approx(predictions)


def test_identical_usage_profiles_share_a_cluster_with_fewer_profiles_than_clusters(
    spark,
):
    zone_hours_df = spark.range(24 * 6 - 1).selectExpr(
        "1L AS network_id",
        "id div 24 AS zone_id",
        "make_timestamp_ntz(2025, 3, 24, id % 24, 0, 0) AS hour_start",
        "(id div 24) % 2 / 2 AS utilization",
    )
    assignments = values(
        clusters.cluster_zones_by_usage(zone_hours_df),
        "cluster_id",
        "distance",
        by="zone_id",
    )
    assert assignments == [
        assignments[0],
        assignments[1],
        assignments[0],
        assignments[1],
        assignments[0],
    ]
    assert assignments[0][0] != assignments[1][0]
    assert assignments[0][1] == assignments[1][1] == 0


def test_residuals_are_checkpointed_every_100_trees_or_20_rounds():
    assert [
        len(stage)
        for stage in boosting._group_into_stages(
            boosting.build_round_schedule(Settings())
        )
    ] == [5, 5, 5]
    assert [len(stage) for stage in boosting._group_into_stages([(1, 0.05)] * 50)] == [
        20,
        20,
        10,
    ]
