"""Locate and read job inputs.

Any table may be ``<name>.parquet`` or ``<name>.csv`` in the input folder, as a single file or a folder of
part files. Delivered files may instead be left in their raw format, in the folders ``session_files`` and
``matrix_files``. :class:`Locations` can override the path of any input.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, monotonically_increasing_id, row_number

from chargetide.columns import MEASURE_COLUMNS
from chargetide.sources import csv_records, schemas, zone_tables
from chargetide.sources.storage import Folder, MissingInputError, file_size

# File names that operators commonly use when exporting the time index and the zone list.
_FILE_ALIASES = {"time_index": "time.csv", "charging_zones": "information.csv"}

# Column headers that operators commonly use when exporting the time index and the zone list.
_CSV_ALIASES = {
    "time_index": {
        "year": "cal_year",
        "month": "cal_month",
        "day": "cal_day",
        "hour": "cal_hour",
        "minute": "cal_minute",
        "second": "cal_second",
    },
    "charging_zones": {
        "grid": "zone_id",
        "count": "capacity",
        "la": "lat",
        "CBD": "cbd",
    },
}
_CSV_OPTIONAL_COLUMNS = {
    "time_index": ("tick",),
    "charging_zones": ("network_id", "slow_count", "lon", "lat"),
}
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Locations:
    """An input folder, with ``paths`` overrides for inputs stored elsewhere or under other names.

    Each key is the name of an input table, or ``occupancy`` or ``volume`` for matrix files of that kind.
    A table is read as CSV if its path ends in ``.csv``, and as Parquet otherwise. For ``session_files`` and
    ``matrix_files``, the path points to the raw delivered files unless it ends in ``.parquet``.
    """

    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.paths) - {*schemas.INPUTS, *MEASURE_COLUMNS}):
            raise ValueError(f"There is no input named {', '.join(unknown)}")


InputDir = str | Locations


class Inputs:
    """Resolves input paths and reads the inputs with a given Spark session."""

    def __init__(self, spark: SparkSession, input_dir: InputDir) -> None:
        locations = (
            input_dir if isinstance(input_dir, Locations) else Locations(input_dir)
        )
        self.spark = spark
        self._folder = Folder(spark, locations.folder)
        self._paths = locations.paths

    def has(self, name: str) -> bool:
        """Return whether an input exists."""
        return any(folder.exists(entry) for folder, entry in self._places(name))

    def path(self, name: str) -> str:
        """Return the path of an input, or raise :class:`MissingInputError`."""
        folder, entry = self._find(name)
        return folder.path(entry)

    def is_stored_by_zone(self, name: str) -> bool:
        """Return whether an input is a bucketed table written by ``store_by_zone``."""
        return zone_tables.bucket_count(*self._find(name)) is not None

    def table(self, name: str, of_files: Column | None = None) -> DataFrame:
        """Read one input table with its declared schema, or raise :class:`MissingInputError`.

        ``of_files`` is a predicate on ``_metadata`` that selects which of the table's files to read.
        """
        (folder, entry), schema = self._find(name), schemas.INPUTS[name]
        file_filter = lit(True) if of_files is None else of_files
        if "zone_id" in schema.names and self.is_stored_by_zone(name):
            return zone_tables.read_by_zone(folder, entry, schema).filter(file_filter)
        if not entry.lower().endswith(".csv"):
            return (
                self.spark.read.schema(schema)
                .parquet(folder.path(entry))
                .filter(file_filter)
            )
        if any(column.dataType == schemas.STRING for column in schema):
            return folder.read_csv(
                entry, schema, scan=partial(csv_records.scan, of_files=file_filter)
            )
        df = folder.read_csv(
            entry, schema, _CSV_OPTIONAL_COLUMNS.get(name, ()), _CSV_ALIASES.get(name)
        ).filter(file_filter)
        return (
            _add_tick_numbers(df)
            if name == "time_index" and "tick" not in df.columns
            else df
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet input as a stream with its declared schema. Each new part file is a delivery."""
        folder, entry = self._find(name)
        if not entry.endswith(".parquet"):
            raise MissingInputError(
                f"Input '{name}' cannot be followed: {folder.path(entry)} is not named *.parquet"
            )
        # The streaming file source requires a folder or a glob, so a single file is passed as a glob.
        pattern = entry if folder.is_folder(entry) else f"{{{entry}}}"
        return folder.stream_parquet(pattern, schemas.INPUTS[name], files_per_batch)

    def delivered(
        self, name: str, kinds: tuple[str, ...] = ()
    ) -> dict[str, str | None]:
        """Map each location of an input's raw files to its file kind, if known. The result is empty for a table.

        Explicit paths for ``kinds`` take precedence. Files named after those kinds are the final fallback.
        """
        kind_by_path = {
            self.path(kind): kind
            for kind in kinds
            if kind in self._paths or self.has(kind)
        }
        if any(kind in self._paths for kind in kinds) or (
            kind_by_path and name not in self._paths and not self.has(name)
        ):
            return kind_by_path
        folder, entry = self._find(name)
        return (
            {}
            if entry.endswith(".parquet") or entry == f"{name}.csv"
            else {folder.path(entry): None}
        )

    def _places(self, name: str) -> list[tuple[Folder, str]]:
        if name in self._paths:
            parent, slash, entry = str(self._paths[name]).rstrip("/").rpartition("/")
            return [(Folder(self.spark, parent + slash or "."), entry)]
        raw_folder = name if name in ("session_files", "matrix_files") else None
        entries = (
            f"{name}.parquet",
            f"{name}.csv",
            _FILE_ALIASES.get(name),
            raw_folder,
        )
        return [(self._folder, entry) for entry in entries if entry]

    def _find(self, name: str) -> tuple[Folder, str]:
        candidates = self._places(name)
        for folder, entry in candidates:
            if folder.exists(readable_entry := folder.readable(entry)):
                return folder, readable_entry
        expected_names = " or ".join(entry for _, entry in candidates)
        raise MissingInputError(
            f"Input '{name}' is missing: {candidates[0][0].root} holds no {expected_names}"
        )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before parsing. Spark already splits large tables on read."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        len(files) < cores
        and sum(file_size(spark, file) for file in files) < cores * _MIN_SPLIT_BYTES
    )
    return df.repartition(cores) if is_small else df


def _add_tick_numbers(time_index: DataFrame) -> DataFrame:
    """Number the rows from 1 in file order. An unpartitioned window is fine at 105,120 rows a year."""
    indexed_df = time_index.select(
        "*", "_metadata", monotonically_increasing_id().alias("place")
    )
    file_order = Window.orderBy(
        "_metadata.file_path", "_metadata.file_block_start", "place"
    )
    return indexed_df.select(
        row_number().over(file_order).cast("long").alias("tick"), *time_index.columns
    )
