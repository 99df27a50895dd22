"""Parquet tables bucketed and sorted by zone, so per-zone operations avoid a shuffle.

Spark only reads bucketing metadata from a catalog. Here the bucket count is recorded by an empty
marker file in the table's folder instead, and the table is registered in the catalog just long enough
to plan a read or write. Any Spark session can therefore use the table without a metastore.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chargetide.sources.storage import Folder

# Spark's default limit.
MAX_BUCKETS = 100_000

_BUCKET_MARKER_PREFIX = "_ZONE_BUCKETS_"
_SORT_COLUMNS = ("zone_id", "network_id", "tick")


def bucket_count(folder: Folder, name: str) -> int | None:
    """Return the table's bucket count, or None if it is missing or was not written by :func:`write_by_zone`."""
    markers = folder.names(f"{folder.readable(name)}/{_BUCKET_MARKER_PREFIX}*")
    return int(markers[0].removeprefix(_BUCKET_MARKER_PREFIX)) if markers else None


def write_by_zone(rows: DataFrame, folder: Folder, name: str, buckets: int) -> None:
    """Write ``rows`` with one file per bucket, overwriting any existing zone-bucketed table.

    ``rows`` may be read from the table being overwritten. No shuffle is needed if it is already
    hash-partitioned by zone into ``buckets`` partitions.
    """
    if folder.exists(name) and bucket_count(folder, name) is None:
        raise FileExistsError(
            f"Not replacing {folder.path(name)}: it is not a table that was stored by zone"
        )
    writer = (
        rows.repartition(buckets, "zone_id")
        .write.bucketBy(buckets, "zone_id")
        .sortBy(*_get_sort_columns(rows.schema))
    )
    with folder.staged(name) as staging_path, _temp_table_name(
        folder.spark
    ) as table_name:
        writer.saveAsTable(table_name, "parquet", path=staging_path)
        Folder(folder.spark, staging_path).touch(f"{_BUCKET_MARKER_PREFIX}{buckets}")


def read_by_zone(folder: Folder, name: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`write_by_zone`, exposing its bucketing to the query planner."""
    bucket_spec = f"CLUSTERED BY (zone_id) SORTED BY ({', '.join(_get_sort_columns(schema))}) INTO {bucket_count(folder, name)} BUCKETS"
    location = (
        folder.uri(folder.readable(name)).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_table_name(folder.spark) as table_name:
        folder.spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return folder.spark.table(table_name)


def _get_sort_columns(schema: StructType) -> list[str]:
    return [column for column in _SORT_COLUMNS if column in schema.names]


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Dropping an external table leaves its files and any query plans built from it intact.
    """
    table_name = f"chargetide_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
