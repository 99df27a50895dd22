"""Jobs that store the current readings bucketed by zone, so that downstream jobs avoid a shuffle."""

from pyspark.sql import DataFrame, SparkSession

from chargetide.columns import READING_KEYS
from chargetide.operators import readings
from chargetide.plans.datasets import Datasets
from chargetide.sources import schemas, zone_tables
from chargetide.sources.inputs import InputDir
from chargetide.sources.storage import Folder

_READINGS = "zone_readings.parquet"
_ZONES = "charging_zones.parquet"
_TIME_INDEX = "time_index.parquet"

# Rebucket once the buckets exceed this multiple of the target rows per task.
_MAX_BUCKET_SIZE_FACTOR = 2


def store_by_zone(
    spark: SparkSession, input_dir: InputDir, output_dir: str | None = None
) -> DataFrame:
    """Merge deliveries into a store of current readings, bucketed by zone, and return those readings.

    The zone list, bucketed the same way, and the time index are written alongside them. The output folder can
    then serve as an input folder where the zone lookup and per-zone operations need no shuffle. The merge
    shuffles only the new deliveries. It is idempotent, and deliveries may arrive in any order.
    """
    data = Datasets(spark, input_dir)
    store = Folder(spark, output_dir)
    schema = schemas.INPUTS["zone_readings"]
    current_df = data.feed.current()
    num_buckets = min(data.feed.partitions(), zone_tables.MAX_BUCKETS)
    if existing_buckets := zone_tables.bucket_count(store, _READINGS):
        existing_df = zone_tables.read_by_zone(store, _READINGS, schema)
        required_buckets = min(
            data.feed.partitions(existing_df.count()), zone_tables.MAX_BUCKETS
        )
        num_buckets = (
            required_buckets
            if required_buckets > _MAX_BUCKET_SIZE_FACTOR * existing_buckets
            else existing_buckets
        )
        current_df = readings.current_readings(
            current_df.repartition(existing_buckets, "zone_id").unionByName(existing_df)
        )
    zone_tables.write_by_zone(current_df, store, _READINGS, num_buckets)
    zone_tables.write_by_zone(data.table("charging_zones"), store, _ZONES, num_buckets)
    store.write_parquet(data.table("time_index"), _TIME_INDEX)
    return zone_tables.read_by_zone(store, _READINGS, schema)


def zone_history_from_store(
    spark: SparkSession, input_dir: InputDir, output_dir: str | None = None
) -> DataFrame:
    """Bucket the readings by zone, then add timestamps, zone features and rolling volume without a shuffle."""
    store = Folder(spark, output_dir)
    store_by_zone(spark, input_dir, store.root)
    features = (
        "utilization",
        "queue_length_proxy",
        "occupancy_density",
        "rolling_3h_volume",
    )
    return (
        Datasets(spark, store.root)
        .feed.timed_features()
        .select(*READING_KEYS, "ts", *features)
    )
