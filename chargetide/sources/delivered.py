"""Read raw operator files from ``<location>/<network id>/``, or directly from the location for network 0."""

from collections.abc import Callable, Mapping
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    size,
    substring_index,
    trim,
    when,
)

from chargetide.frames import position, cumulative_window
from chargetide.sources import json_documents
from chargetide.sources.storage import list_files, materialize


class DeliveredFiles:
    """The files at the given locations, numbered from 1 by arrival time and then by path.

    ``locations`` maps each file or folder to the kind of its files. If the kind is None, ``infer_kind``
    derives it from the lowercased file name, returning null for an unrecognized name.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Mapping[str, str | None],
        infer_kind: Callable[[Column], Column],
    ) -> None:
        self._spark = spark
        self._locations = locations
        self._kind_of = infer_kind

    @cached_property
    def _files(self) -> DataFrame:
        path_parts = col("below")
        inferred_kind = self._kind_of(lower(substring_index("file_path", "/", -1)))
        listings = (
            list_files(self._spark, location).withColumn(
                "kind", coalesce(lit(kind), inferred_kind)
            )
            for location, kind in self._locations.items()
        )
        folder = get(path_parts, 0)
        network_id = when(size(path_parts) <= 1, 0).when(
            folder.rlike(r"\A\d+\z"), folder.try_cast("long")
        )
        problem = when(network_id.isNull(), "unknown_network").when(
            isnull("kind"), "unknown_kind"
        )
        # Numbering runs in a single task. The listing is no larger than the file index Spark keeps to plan a scan.
        files = reduce(DataFrame.unionByName, listings).select(
            (position((), "file_modification_time", "file_path") + 1).alias("file_id"),
            network_id.alias("network_id"),
            "kind",
            col("file_modification_time").alias("received_at"),
            "file_path",
            "file_size",
            problem.alias("problem"),
        )
        return materialize(files)

    def strays(self) -> DataFrame:
        """Return the files with an unknown network or kind, with the reason in ``problem``."""
        return self._files.filter(isnotnull("problem")).drop("kind", "file_size")

    def known(self) -> DataFrame:
        """Return the files with a known network and kind."""
        return self._files.filter(isnull("problem")).drop("problem", "file_size")

    def bodies(self, name_pattern: str, max_bytes: int) -> DataFrame:
        """Read each known file of at most ``max_bytes`` that matches a glob pattern, with its full text in ``body``."""
        small_files = self._scan(name_pattern, wholetext=True).filter(
            col("_metadata.file_size") <= max_bytes
        )
        return small_files.select(
            "_metadata.file_path", col("value").alias("body")
        ).join(self.known(), "file_path")

    def json_chunks(self, name_pattern: str, threshold_bytes: int) -> DataFrame | None:
        """Read matching JSON documents above ``threshold_bytes`` in parallel chunks; return None if there are none."""
        if self._files.filter(
            (col("kind") == "json") & (col("file_size") > threshold_bytes)
        ).isEmpty():
            return None
        return json_documents.read_chunks(
            self._spark, list(self._locations), name_pattern, threshold_bytes
        )

    def lines(self, name_pattern: str = "*", skip_blank: bool = False) -> DataFrame:
        """Read each ``line`` of the known files with its 1-based ``line_no``. Files are scanned once, large ones in parallel."""
        block = col("_metadata.file_block_start").alias("block")
        line = col("value").alias("line")
        lines = self._scan(name_pattern, wholetext=False).select(
            "_metadata.file_path", block, line
        )
        lines = lines.filter(trim("line") != "") if skip_blank else lines
        # Lines within a file block get consecutive IDs, so each block only needs an offset.
        indexed_lines = materialize(
            lines.withColumn("place", monotonically_increasing_id())
        )
        running_line_count = F.sum(count("*")).over(
            cumulative_window(["file_path"], "block")
        )
        block_offsets = indexed_lines.groupBy("file_path", "block").agg(
            (running_line_count - F.max("place")).alias("shift")
        )
        lines_with_offsets = indexed_lines.join(
            materialize(block_offsets.join(self.known(), "file_path")),
            ["file_path", "block"],
        )
        line_no = (col("place") + col("shift")).cast("int")
        return lines_with_offsets.withColumn("line_no", line_no).drop(
            "block", "place", "shift"
        )

    def _scan(self, name_pattern: str, wholetext: bool) -> DataFrame:
        reader = self._spark.read.options(
            pathGlobFilter=name_pattern, recursiveFileLookup=True
        )
        return reader.text(list(self._locations), wholetext)
