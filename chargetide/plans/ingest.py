"""Jobs that ingest raw exports and delivered files, and quarantine or report invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chargetide.columns import MEASURE_COLUMNS
from chargetide.operators import calendar, quality, sessions, sketches
from chargetide.plans import outputs
from chargetide.plans.datasets import Datasets
from chargetide.sources import json_documents, matrix_files, schemas, session_files
from chargetide.sources.delivered import DeliveredFiles
from chargetide.sources.inputs import InputDir, repartition_if_small
from chargetide.sources.storage import Folder, materialize


def convert_sessions(
    spark: SparkSession, input_dir: InputDir, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw session export and write it as JSON, unless a committed copy already exists."""
    return store_sessions(Datasets(spark, input_dir), Folder(spark, output_dir))


def read_session_files(
    spark: SparkSession, input_dir: InputDir, output_dir: str | None = None
) -> DataFrame:
    """Parse delivered session JSON into typed rows, and quarantine invalid files and records with a reason."""
    return ingest_session_files(
        Datasets(spark, input_dir), Folder(spark, output_dir)
    ).drop("received_at")


def read_session_export(
    spark: SparkSession, export_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load session history in parallel from a JSON document of any size and layout, or a directory of them.

    Applies the same validation rules as ``read_session_files``. Each record retains its position. Unparseable
    documents and invalid records are written to ``quarantine/session_exports`` with a reason.
    """
    output = Folder(spark, output_dir)
    chunks = json_documents.read_chunks(spark, [str(export_path)])
    records = output.write_parquet(session_files.parse_chunks(chunks), "export_records")
    output.write_parquet(
        session_files.get_rejected_records(records), "quarantine/session_exports"
    )
    return session_files.get_exported_sessions(records)


def session_file_audit(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Report each delivered session file's layout, valid and invalid record counts, and whether it is a duplicate."""
    return session_files.audit(*_load_session_files(Datasets(spark, input_dir)))


def read_zone_matrices(
    spark: SparkSession, input_dir: InputDir, output_dir: str | None = None
) -> DataFrame:
    """Unpivot delivered occupancy and volume matrices into one long-format table, quarantining malformed lines."""
    return ingest_matrix_files(
        Datasets(spark, input_dir), Folder(spark, output_dir)
    ).drop("received_at")


def tick_calendar(
    spark: SparkSession, input_dir: InputDir, output_dir: str | None = None
) -> DataFrame:
    """Map each tick to its timestamp and slot, and report rows with an invalid date or time."""
    data = Datasets(spark, input_dir)
    Folder(spark, output_dir).write_csv(
        calendar.find_invalid_times(data.table("time_index")),
        "reports/impossible_times",
    )
    return data.calendar


def input_quality_report(
    spark: SparkSession, input_dir: InputDir, output_dir: str | None = None
) -> DataFrame:
    """Count the sessions and readings per network that are dropped, defaulted or unmatched during cleaning."""
    data = Datasets(spark, input_dir)
    report = quality.compute_input_quality(data.table("charging_sessions"), data.feed)
    return Folder(spark, output_dir).write_csv(report, "reports/input_quality")


def approx_describe_inputs(spark: SparkSession, input_dir: InputDir) -> DataFrame:
    """Summarize raw occupancy, volume and energy per network, with approximate quartiles."""
    data = Datasets(spark, input_dir)
    return sketches.approx_describe_inputs(
        data.table("zone_readings"), data.table("charging_sessions")
    )


def store_sessions(data: Datasets, output: Folder, not_before: int = 0) -> DataFrame:
    """Return cleaned sessions from JSON, writing them first if missing or older than ``not_before`` (epoch ms)."""
    finished_at = output.finished_at(outputs.SESSIONS)
    if finished_at is None or finished_at < not_before:
        output.write_json(
            sessions.clean_sessions(
                repartition_if_small(data.table("charging_sessions"))
            ),
            outputs.SESSIONS,
        )
    return output.read_json(outputs.SESSIONS, schemas.SESSIONS)


def ingest_session_files(data: Datasets, output: Folder) -> DataFrame:
    """Parse the session files once, write all records with their validation status, and return the valid ones."""
    _, parsed = _load_session_files(data)
    records = output.write_parquet(parsed, "session_records")
    output.write_parquet(
        session_files.get_rejected_records(records), "quarantine/session_files"
    )
    return session_files.good_records(records)


def ingest_matrix_files(data: Datasets, output: Folder) -> DataFrame:
    """Read the matrix files once, quarantine unparseable input, and write and return the parsed cells."""
    if locations := data.inputs.delivered("matrix_files", MEASURE_COLUMNS):
        delivered = DeliveredFiles(data.spark, locations, matrix_files.kind_of)
        lines = delivered.lines().withColumnRenamed("kind", "matrix_kind")
        rejected = matrix_files.get_rejected_lines(lines).unionByName(
            delivered.strays(), allowMissingColumns=True
        )
    else:
        lines = materialize(matrix_files.split_lines(data.table("matrix_files")))
        rejected = matrix_files.get_rejected_lines(lines)
    output.write_parquet(rejected, "quarantine/matrix_files")
    # Materialize the headers so Spark knows their size and can broadcast them when they are small enough.
    headers = materialize(matrix_files.parse_headers(lines))
    return output.write_parquet(
        matrix_files.parse_cells(repartition_if_small(lines), headers), "matrix_cells"
    )


def _load_session_files(data: Datasets) -> tuple[DataFrame, DataFrame]:
    """Return one row per session file, with a ``body`` for duplicate detection, and all parsed records."""
    if not (locations := data.inputs.delivered("session_files")):
        files = data.table("session_files")
        return files, session_files.parse_files(repartition_if_small(files))

    delivered = DeliveredFiles(data.spark, locations, session_files.kind_of)
    documents = delivered.bodies(
        session_files.JSON_GLOB, session_files.LARGE_FILE_BYTES
    )
    lines = delivered.lines(session_files.JSONL_GLOB, skip_blank=True)
    unrecognized_files = delivered.strays().withColumn("shape", lit("unreadable"))
    files = documents.unionByName(
        session_files.compute_jsonl_digests(lines), allowMissingColumns=True
    )
    parsed = session_files.parse_files(repartition_if_small(documents)).unionByName(
        session_files.parse_lines(repartition_if_small(lines))
    )
    if (
        chunks := delivered.json_chunks(
            session_files.JSON_GLOB, session_files.LARGE_FILE_BYTES
        )
    ) is not None:
        digests = json_documents.compute_file_digests(chunks).withColumnRenamed(
            "digest", "body"
        )
        records = session_files.parse_chunks(chunks).withColumn(
            "record_no", col("record_no").cast("int")
        )
        files = files.unionByName(digests.join(delivered.known(), "file_path"))
        parsed = parsed.unionByName(records.join(delivered.known(), "file_path"))
    return tuple(
        df.drop("kind").unionByName(unrecognized_files, allowMissingColumns=True)
        for df in (files, parsed)
    )
