"""Versioned Parquet tables, e.g. with one version per streaming micro-batch.

Versions are consecutive and start at 1. Writes are idempotent: rewriting a version overwrites only
that version, so a job that failed partway through can safely retry it.
"""

import operator
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import LongType, StructField, StructType

from chargetide.columns import Keys
from chargetide.frames import empty, get_latest_by_key
from chargetide.sources.storage import Folder

_MAX_SCANNED_RANGES = 32


class UpsertTable:
    """A merge-on-read table with one row per key, stored as one folder of changed rows per version.

    Rows are deduplicated by key, keeping the one with the highest ``precedence`` (by default, the latest
    version). Upsert cost scales with the number of changed rows rather than the table size, and all earlier
    versions remain readable. To limit read amplification, changes are also compacted in tiers: every
    ``fan_in`` versions, every ``fan_in ** 2`` versions, and so on. Compacted files are sorted by key, so
    lookups on the first key column can skip most of the data.
    """

    def __init__(
        self,
        folder: Folder,
        name: str,
        schema: StructType | str,
        keys: Keys,
        precedence: Keys = ("version",),
        fan_in: int = 16,
    ) -> None:
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(folder.spark, folder.path(name))
        self._keys = keys
        self._precedence = precedence
        self._fan_in = fan_in

    def upsert(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as the given version and return the written rows. ``df`` must be unique by key."""
        changes_df = self._folder.write_parquet(
            df.select(*self.schema.names), f"changes/version={version}"
        )
        span = self._span(version)
        if span > 1:
            partitions = [
                f"changes/version={version}",
                *self._parts(version - 1, since=version - span),
            ]
            self._folder.write_parquet(
                self._merge(self._scan(partitions)).sort(*self._keys),
                f"merged/version={version}",
            )
        return changes_df

    def read(
        self, version: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest committed version.

        If given, ``matching`` must contain a subset of the key columns and filters the result with a semi join.
        """
        partitions = list(
            self._parts(self.last_version() if version is None else version)
        )
        df = self._scan(partitions)
        if matching is not None:
            if self._keys[0] in matching.columns and any(
                partition.startswith("merged") for partition in partitions
            ):
                df = df.filter(_build_key_range_filter(matching, self._keys[0]))
            df = df.join(matching, matching.columns, "left_semi")
        return self._merge(df) if len(partitions) > 1 else df.select(*self.schema.names)

    def last_version(self) -> int:
        """Return the latest fully committed version, or 0 if the table has never been written."""
        latest = max(
            (
                int(name.partition("=")[2])
                for name in self._folder.finished("changes/version=*")
            ),
            default=0,
        )
        return (
            latest - 1
            if latest and not self._folder.finished(next(self._parts(latest)))
            else latest
        )

    def _span(self, version: int) -> int:
        span = 1
        while version % (span * self._fan_in) == 0:
            span *= self._fan_in
        return span

    def _parts(self, version: int, since: int = 0) -> Iterator[str]:
        while version > since:
            span = self._span(version)
            yield f"{'merged' if span > 1 else 'changes'}/version={version}"
            version -= span

    def _scan(self, partitions: list[str]) -> DataFrame:
        spark = self._folder.spark
        schema = StructType([*self.schema, StructField("version", LongType())])
        df = empty(spark, schema)
        for subdir in ("changes", "merged"):
            paths = [
                self._folder.path(partition)
                for partition in partitions
                if partition.startswith(subdir)
            ]
            if paths:
                reader = spark.read.schema(schema).option(
                    "basePath", self._folder.path(subdir)
                )
                df = df.unionByName(reader.parquet(*paths))
        return df

    def _merge(self, df: DataFrame) -> DataFrame:
        return get_latest_by_key(df, self._keys, self._precedence).select(
            *self.schema.names
        )


def _build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a filter of a few literal ranges covering all values of ``key``, for Parquet predicate pushdown."""
    partitioned_keys_df = (
        df.select(key).distinct().repartitionByRange(_MAX_SCANNED_RANGES, key)
    )
    ranges = (
        partitioned_keys_df.groupBy(spark_partition_id())
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return reduce(
        operator.or_,
        (col(key).between(lower, upper) for _, lower, upper in ranges),
        lit(False),
    )
