"""Read and write folders of named tables on any file system that Spark supports."""

import logging
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, size, split
from pyspark.sql.types import StringType, StructField, StructType

from chargetide.session import is_local

log = logging.getLogger(__name__)

CSV_DIALECT = {"escape": '"', "timeZone": "UTC"}

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SUCCESS_MARKER = "_SUCCESS"
_STAGED = ".staged"
_REPLACED = ".replaced"
_OUTGOING = "outgoing"
_MAX_CONCURRENT_RENAMES = 16
_TABLE_FILE_PREFIXES = ("part-", "_", ".")
_CSV_OPTIONS = CSV_DIALECT | {"header": True}
_ISO_UTC_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

Materializer = Callable[[DataFrame], DataFrame]


class MissingInputError(FileNotFoundError):
    """Raised when a required table does not exist or its write never finished."""


def scan_csv(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Read CSV strictly, failing if any header or record does not match ``schema``."""
    return spark.read.options(**_CSV_OPTIONS | options).csv(
        path, schema, mode="FAILFAST", enforceSchema=False
    )


class Folder:
    """A folder of named tables. Writing a table overwrites only the existing table of that name.

    A table is written to a sibling ``.staged`` folder and renamed into place once complete. A failed write
    therefore leaves the previous version intact, and a table can be overwritten from its own rows. The previous
    version moves to ``.replaced``, where it stays until its owner expires it. Concurrent writes to a table are unsupported.

    Without a ``root``, a unique path under this application's part of the shared checkpoint folder is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark, self._is_private = spark, not root
        self.root = str(
            root or f"{get_application_folder(spark)}/{uuid.uuid4().hex}"
        ).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named entry."""
        return f"{self.root}/{name}"

    def uri(self, name: str) -> str:
        """Return the entry's :meth:`path` as a fully qualified URI."""
        file_system, path = _resolve_hadoop_path(self.spark, self.path(name))
        return file_system.makeQualified(path).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return bool(self._glob(name))

    def is_folder(self, name: str) -> bool:
        """Return whether the entry is a folder of part files rather than a single file."""
        return any(status.isDirectory() for status in self._glob(name))

    def names(self, pattern: str) -> list[str]:
        """List the base names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def readable(self, name: str) -> str:
        """Return the entry to read a table from: ``name``, or its outgoing backup while an overwrite is between renames."""
        outgoing = _backup_path(name, _OUTGOING)
        return outgoing if not self.exists(name) and self.exists(outgoing) else name

    def finished_at(self, name: str) -> int | None:
        """Return when the table's write finished, in epoch milliseconds, or None if it is missing or incomplete."""
        markers = self._glob(f"{self.readable(name)}/{_SUCCESS_MARKER}")
        return max((marker.getModificationTime() for marker in markers), default=None)

    def finished(self, pattern: str) -> list[str]:
        """List the base names of the fully written, committed tables that match a name or glob pattern."""
        return [
            marker.getPath().getParent().getName()
            for marker in self._glob(f"{pattern}/{_SUCCESS_MARKER}")
        ]

    def touch(self, name: str) -> None:
        """Create an empty file."""
        file_system, path = _resolve_hadoop_path(self.spark, self.path(name))
        file_system.createNewFile(path)

    def change_suffix(self, name: str, old_suffix: str, new_suffix: str) -> None:
        """Change the extension of a newly written table's part files, renaming them concurrently."""
        parts = [f"{name}/{part}" for part in self.names(f"{name}/part-*{old_suffix}")]
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(
                pool.map(
                    self._rename,
                    parts,
                    (part.removesuffix(old_suffix) + new_suffix for part in parts),
                )
            )

    @contextmanager
    def staged(self, name: str, partition_by: Sequence[str] = ()) -> Iterator[str]:
        """Yield a staging location for a table and commit it as ``name`` if the block exits without an error."""
        log.info("Writing %s", self.path(name))
        if self.exists(name):
            allowed_prefixes = ",".join(
                [*_TABLE_FILE_PREFIXES, *(f"{column}=" for column in partition_by)]
            )
            num_unexpected = len(self._glob(f"{name}/*")) - len(
                self._glob(f"{name}/{{{allowed_prefixes}}}*")
            )
            if num_unexpected or not self.is_folder(name):
                raise FileExistsError(
                    f"Not replacing {self.path(name)}: it is not a table that Spark wrote"
                )
        elif self._is_private:
            # A private folder has no other readers, so skip the rename, which object stores implement as a copy.
            yield self.uri(name)
            return

        staging_name = posixpath.join(
            posixpath.dirname(name), _STAGED, uuid.uuid4().hex
        )
        try:
            yield self.uri(staging_name)
            self._put_in_place(staging_name, name)
        finally:
            file_system, staging_path = _resolve_hadoop_path(
                self.spark, self.path(staging_name)
            )
            file_system.delete(staging_path, True)

    def earlier_versions(self, name: str) -> list[str]:
        """List a table's complete previous versions, oldest first, each named by the UTC time it was replaced."""
        return sorted(self.finished(_backup_path(name, "[0-9]*")))

    def restore(self, name: str, version: str | None = None) -> str:
        """Restore one of the :meth:`earlier_versions`, by default the latest, and return the restored version.

        The current table is archived as a previous version, so a second restore undoes the first.
        The restored table's success marker is refreshed, which tells resuming jobs that their results are stale.
        """
        if self.exists(name):
            self._retire_outgoing(name)
        versions = self.earlier_versions(name)
        version = version or max(versions, default=None)
        if version not in versions:
            raise MissingInputError(
                f"{self.path(name)} has these earlier versions: {', '.join(versions) or 'none'}"
            )
        file_system, marker = _resolve_hadoop_path(
            self.spark, self.path(f"{_backup_path(name, version)}/{_SUCCESS_MARKER}")
        )
        file_system.create(marker, True).close()
        self._put_in_place(_backup_path(name, version), name)
        return version

    def _put_in_place(self, source_name: str, name: str) -> None:
        """Swap in a new table. If interrupted at any step, :meth:`readable` finds the complete old or new version."""
        if self.exists(name):
            self._retire_outgoing(name)
            self._rename(name, _backup_path(name, _OUTGOING))
        self._rename(source_name, name)
        self._retire_outgoing(name)

    def _retire_outgoing(self, name: str) -> None:
        if self.exists(outgoing := _backup_path(name, _OUTGOING)):
            self._rename(
                outgoing,
                _backup_path(name, datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%fZ")),
            )

    def _rename(self, old_name: str, new_name: str) -> None:
        (file_system, source), (_, target) = (
            _resolve_hadoop_path(self.spark, self.path(name))
            for name in (old_name, new_name)
        )
        file_system.mkdirs(target.getParent())
        # If the target is an existing folder, Hadoop would move the source inside it.
        if file_system.exists(target) or not file_system.rename(source, target):
            raise OSError(f"Could not rename {source} to {target}")

    def _glob(self, pattern: str) -> Sequence:
        file_system, path = _resolve_hadoop_path(self.spark, self.path(pattern))
        return file_system.globStatus(path) or []

    def write_parquet(
        self, rows: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write rows as Parquet and return the written table."""
        with self.staged(name, partition_by) as path:
            _create_writer(rows).parquet(path, partitionBy=list(partition_by) or None)
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def write_csv(self, rows: DataFrame, name: str) -> DataFrame:
        """Write rows as CSV with a header and return the written table. Numbers keep their full precision."""
        with self.staged(name) as path:
            _create_writer(rows).options(**_CSV_OPTIONS | _ISO_UTC_OPTIONS).csv(path)
        return self.spark.read.options(**_CSV_OPTIONS).csv(self.path(name), rows.schema)

    def write_json(self, rows: DataFrame, name: str) -> None:
        """Write rows as JSON Lines, with timestamps in ISO 8601 UTC."""
        with self.staged(name) as path:
            _create_writer(rows).options(**_ISO_UTC_OPTIONS).json(
                path, ignoreNullFields=False
            )

    def write_text(self, lines: DataFrame, name: str) -> None:
        """Write a single string column as lines of text."""
        with self.staged(name) as path:
            _create_writer(lines).text(path)

    def stream_parquet(
        self, pattern: str, schema: StructType | str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the Parquet files in a folder or under a glob pattern as a stream, oldest first."""
        reader = self.spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(self.path(pattern))

    def read_json(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table written by :meth:`write_json`."""
        return self.spark.read.options(**_ISO_UTC_OPTIONS).json(
            self.path(self.readable(name)), schema, mode="FAILFAST"
        )

    def read_csv(
        self,
        name: str,
        schema: StructType,
        optional: Collection[str] = (),
        aliases: Mapping[str, str] | None = None,
        scan: Callable[[SparkSession, str, StructType], DataFrame] = scan_csv,
    ) -> DataFrame:
        """Read CSV, matching columns by header name and applying the types in ``schema``.

        Columns may use their own name or an alias, and appear in any order as long as all part files agree.
        Undeclared columns are ignored, and missing ones raise an error unless they are ``optional``.
        ``scan`` reads the files once their schema is resolved; the default treats each line as one record.
        """
        path = self.path(self.readable(name))
        header = self.spark.read.options(**_CSV_OPTIONS).csv(path).columns
        source_names = {
            (aliases or {}).get(source_name, source_name): source_name
            for source_name in header
        }
        missing = [
            column
            for column in schema.names
            if column not in source_names and column not in optional
        ]
        if missing:
            raise ValueError(
                f"{self.path(name)} lacks the columns {', '.join(missing)}"
            )
        types = {
            source_names[field.name]: field.dataType
            for field in schema
            if field.name in source_names
        }
        file_schema = StructType(
            [
                StructField(source_name, types.get(source_name, StringType()))
                for source_name in header
            ]
        )
        rows = scan(self.spark, path, file_schema)
        return rows.select(
            *(
                rows[source_names[column]].alias(column)
                for column in schema.names
                if column in source_names
            )
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint folder and read them back, so plans that reuse them compute them once.

    Unlike a cache, the copy survives executor loss and gives the planner accurate size statistics.
    """
    return Folder(rows.sparkSession).write_parquet(rows, "rows")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserve partitioning and row order, which a Parquet scan does not."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :func:`materialize` function for temporary tables that are deleted when the block exits.

    Their temporary folder is removed on exit, so materialize anything that must outlive the block.
    A table's shuffle files are cleaned up as soon as it is written.
    """
    folder = Folder(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield lambda rows: folder.write_parquet(rows, uuid.uuid4().hex)
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
        file_system, scratch_path = _resolve_hadoop_path(spark, folder.root)
        file_system.delete(scratch_path, True)


def get_application_folder(spark: SparkSession) -> str:
    """Return the folder that holds all of this Spark application's intermediate tables, so they can expire together."""
    return (
        f"{get_checkpoint_folder(spark)}/chargetide-{spark.sparkContext.applicationId}"
    )


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder. If none is set, only a local session falls back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                f"Set {_CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="chargetide-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list the non-empty files at a location without reading their contents.

    The columns are ``file_path``, ``file_size``, ``file_modification_time`` and ``below``: the
    file's path components relative to the location, which is empty if the location is the file itself.
    """
    file_system, path = _resolve_hadoop_path(spark, location)
    path_parts = split(
        regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?/", ""), "/"
    )
    relative_parts = F.slice(
        path_parts, file_system.makeQualified(path).depth() + 1, size(path_parts)
    ).alias("below")
    files = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    return files.select(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time")),
        relative_parts,
    )


def file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of one of a DataFrame's input files."""
    file_system, path = _resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(path).getLen()


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def _backup_path(name: str, version: str) -> str:
    parent, table = posixpath.split(name)
    return posixpath.join(parent, _REPLACED, table, version)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, since PySpark has no file system API."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path
