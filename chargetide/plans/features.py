"""Standalone jobs that expose the intermediate features between the raw inputs and the analytical base table."""

from pyspark.sql import DataFrame, SparkSession

from chargetide.columns import MEASURE_COLUMNS, READING_KEYS
from chargetide.operators import sessions, sketches, utilization
from chargetide.operators.readings import ZONE_ATTRIBUTES
from chargetide.plans.datasets import Datasets
from chargetide.settings import DEFAULTS, Settings
from chargetide.sources.inputs import InputDir


def session_peak_hours(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Flag the UTC hours of the day whose session count reaches the network's upper quartile."""
    return sessions.compute_peak_hours(
        sessions.aggregate_by_slot(Datasets(spark, input_dir).sessions)
    )


def session_profile(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate sessions, energy and flat-tariff revenue per network and UTC hour of the week."""
    return sessions.session_profile(
        sessions.aggregate_by_slot(Datasets(spark, input_dir).sessions),
        settings=settings,
    )


def local_session_profile(
    spark: SparkSession, input_dir: InputDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the session profile in each network's time zone, so that peak hours are in local time."""
    data = Datasets(spark, input_dir)
    return sessions.build_local_session_profile(data.sessions, data.networks, settings)


def zone_features(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Enrich each current reading with its timestamp, zone attributes, utilization, overflow queue and density."""
    derived_columns = ("utilization", "queue_length_proxy", "occupancy_density")
    return (
        Datasets(spark, input_dir)
        .feed.all_features()
        .select(
            *READING_KEYS, "ts", *MEASURE_COLUMNS, *ZONE_ATTRIBUTES, *derived_columns
        )
    )


def blended_utilization(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Blend the mean and exact 90th percentile of zone utilization per network and tick."""
    feed = Datasets(spark, input_dir).feed
    return utilization.aggregate_by_tick(
        feed.all_features(), crowded=feed.crowded_series()
    )


def approx_blended_utilization(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Compute blended utilization per tick across all networks, using an approximate percentile."""
    return sketches.approx_blended_utilization(
        Datasets(spark, input_dir).feed.all_features()
    )


def hourly_utilization(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Compute blended utilization per network and calendar hour."""
    return utilization.hourly_utilization(Datasets(spark, input_dir).feed)


def utilization_profile(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Compute mean utilization per network and hour of the week."""
    return utilization.by_slot(hourly_utilization(spark, input_dir))


def rolling_volume(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Return each timestamped reading's volume with a rolling average over its zone's last 36 readings."""
    return Datasets(spark, input_dir).timed_readings.select(
        *READING_KEYS, "ts", "volume", "rolling_3h_volume"
    )


def volume_profile(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Aggregate total and rolling charging volume per network and hour of the week."""
    return utilization.build_load_profile(
        Datasets(spark, input_dir).timed_readings, utilization.VOLUME_COLUMNS
    )


def occupancy_profile(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Aggregate overflow queue, density, capacity and zone flags per network and hour of the week."""
    return utilization.build_load_profile(
        Datasets(spark, input_dir).feed.timed_features(), utilization.OCCUPANCY_COLUMNS
    )
