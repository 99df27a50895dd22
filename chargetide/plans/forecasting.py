"""Jobs that split the base table, fit models and evaluate them on held-out data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chargetide.columns import NETWORK_KEYS
from chargetide.frames import empty, filter_segment
from chargetide.models import clusters, demand, load_forecast, zone_forecasts
from chargetide.operators import evaluation, sessions, splits
from chargetide.plans import outputs
from chargetide.plans.datasets import Datasets
from chargetide.settings import DEFAULTS, Settings
from chargetide.sources.inputs import InputDir
from chargetide.sources.storage import Folder, materialize


def ordered_split(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split each network's base rows chronologically into train and test sets, and report undersized networks."""
    slots = materialize(
        Datasets(spark, input_dir).base.select(*NETWORK_KEYS, "time_step")
    )
    undersized = splits.too_small(slots, "time_step", settings=settings)
    Folder(spark, output_dir).write_csv(undersized, outputs.REFUSED_NETWORKS)
    return splits.chronological_split(slots, settings=settings)


def stratified_split(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply a reproducible stratified random split to each network's base rows, and report undersized networks."""
    slots = materialize(
        Datasets(spark, input_dir).base.select(
            *NETWORK_KEYS, "time_step", "mean_utilization"
        )
    )
    undersized = splits.too_small(slots, "mean_utilization", settings=settings)
    Folder(spark, output_dir).write_csv(undersized, outputs.REFUSED_NETWORKS)
    return splits.stratified_split(slots, settings=settings).drop("mean_utilization")


def demand_forecast(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the demand model, predict every slot, and report the error on the test rows."""
    model = demand.DemandModel(settings)
    predictions = demand.split_and_predict(
        Datasets(spark, input_dir, settings).base, model
    )
    report = model.error_report(filter_segment(predictions, split_name=splits.TEST))
    Folder(spark, output_dir).write_csv(report, outputs.FORECAST_ERROR)
    actual = col(demand.TARGET).alias("u_actual")
    return predictions.select(
        *NETWORK_KEYS,
        "time_step",
        "split_name",
        actual,
        "u_pred",
        "q_pred",
        "congestion_prob"
    )


def demand_learning_curve(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the demand model's train and test error after each added tree, and report undersized networks."""
    base = materialize(Datasets(spark, input_dir, settings).base)
    undersized = splits.too_small(base, demand.TARGET, settings=settings)
    Folder(spark, output_dir).write_csv(undersized, outputs.REFUSED_NETWORKS)
    labeled = materialize(
        demand.filter_labeled_rows(splits.stratified_split(base, settings=settings))
    )
    split_dfs = [
        filter_segment(labeled, split_name=name) for name in (splits.TRAIN, splits.TEST)
    ]
    if any(df.isEmpty() for df in split_dfs):
        return empty(spark, demand.LEARNING_CURVE_SCHEMA)
    return demand.DemandModel(settings).learning_curve(*split_dfs)


def zone_day_ahead_forecast(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast every zone's hourly utilization a day ahead, and report the error on the test hours."""
    data = Datasets(spark, input_dir)
    forecast = zone_forecasts.day_ahead_forecast(
        data.zone_hours, data.calendar, settings
    )
    _write_forecast_error(Folder(spark, output_dir), forecast, "u_actual", "u_pred")
    return forecast


def congestion_probability(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the probability that a zone exceeds 80% utilization in the next hour."""
    data = Datasets(spark, input_dir)
    return zone_forecasts.congestion_probability(
        data.zone_hours, data.calendar, settings
    )


def charging_load_forecast(
    spark: SparkSession,
    input_dir: InputDir,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast each network's energy demand for the next day, and report the error on the test dates."""
    daily_demand = sessions.compute_daily_demand(Datasets(spark, input_dir).sessions)
    forecast = load_forecast.forecast_next_day_load(daily_demand, settings=settings)
    _write_forecast_error(Folder(spark, output_dir), forecast, "kwh_actual", "kwh_pred")
    return forecast


def zone_usage_clusters(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster zones by their daily usage pattern, such as fleet depot or public use."""
    return clusters.cluster_zones_by_usage(
        Datasets(spark, input_dir).zone_hours, settings=settings
    )


def _write_forecast_error(
    output: Folder, predictions: DataFrame, actual_col: str, predicted_col: str
) -> None:
    output.write_csv(
        evaluation.compute_accuracy(predictions, (), actual_col, predicted_col),
        outputs.FORECAST_ERROR,
    )
